"""Job entry points: each reads the raw extracts under `source_dir` and returns a DataFrame.

Every function takes the Spark session and the folder that holds `<name>.<fmt>` for the five
extracts (patients, providers, encounters, conditions, observations). The returned frames are
lazy unless the job has to write (staging, export, publishing), in which case the frame
describes what was written and read back. `as_of` defaults to `session.run_date`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spark_cohorts.functions.codes import DIABETES_CODES, DIABETES_PATTERN
from spark_cohorts.functions.risk import DEFAULT_SEED
from spark_cohorts.operators import cohorts, comorbidities, dimensions, facts, features, matching, quality, readmissions, records, rollups
from spark_cohorts.operators import registry_reports
from spark_cohorts.operators.joins import materialize
from spark_cohorts.operators.visits import first_patient_records
from spark_cohorts.plans import clean_publish, daily_refresh, evaluation, readmission_model, research_release, risk_model, scoring
from spark_cohorts.plans.registry_view import publish_registry_view
from spark_cohorts.plans.star_schema import build_star_schema as _build_star_schema
from spark_cohorts.plans.star_schema import star_schema
from spark_cohorts.schemas import EXTRACT_REGISTRY_VIEW, SCORED_REGISTRY_VIEW
from spark_cohorts.session import configured_date, new_work_dir, run_date
from spark_cohorts.sources.extracts import read_extracts
from spark_cohorts.sources.extracts import validate_raw_extracts as _validate
from spark_cohorts.sources.staged import export_csv, read_staged, read_table, write_table
from spark_cohorts.sources.warehouse import reload_warehouse as _reload


def _raw(spark: SparkSession, source_dir: str, fmt: str, names: Sequence[str]):
    return read_extracts(spark, source_dir, fmt, names)


# Star schema tables


def dim_patients(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return dimensions.dim_patients(_raw(spark, source_dir, fmt, ["patients"])["patients"])


def dim_providers(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return dimensions.dim_providers(_raw(spark, source_dir, fmt, ["providers"])["providers"])


def dim_clinical_codes(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    raw = _raw(spark, source_dir, fmt, ["conditions", "observations"])
    return dimensions.dim_clinical_codes(raw["conditions"], raw["observations"])


def dim_date(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    raw = _raw(spark, source_dir, fmt, ["encounters", "conditions", "observations"])
    return dimensions.dim_date(raw["encounters"], raw["conditions"], raw["observations"])


def encounter_date_bounds(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return dimensions.encounter_date_bounds(_raw(spark, source_dir, fmt, ["encounters"])["encounters"])


def encounter_calendar(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return dimensions.encounter_calendar(_raw(spark, source_dir, fmt, ["encounters"])["encounters"])


def fact_encounters(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return facts.fact_encounters(_raw(spark, source_dir, fmt, ["encounters"])["encounters"])


def fact_conditions(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return facts.fact_conditions(_raw(spark, source_dir, fmt, ["conditions"])["conditions"])


def fact_observations(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return facts.fact_observations(_raw(spark, source_dir, fmt, ["observations"])["observations"])


def validate_raw_extracts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Row count and missing required columns per extract; raises when any is absent or short."""
    return _validate(spark, source_dir, fmt)


# Cohorts


def _cohort_inputs(spark: SparkSession, source_dir: str, fmt: str, keyed: bool = False):
    """dim_patients, condition facts and the code dictionary over the raw extracts.

    Cohorts never read condition_id, so unless `keyed` the conditions come without it.
    """
    raw = _raw(spark, source_dir, fmt, ["patients", "conditions", "observations"])
    codes = dimensions.dim_clinical_codes(raw["conditions"], raw["observations"])
    conditions = facts.fact_conditions(raw["conditions"]) if keyed else facts.condition_records(raw["conditions"])
    return dimensions.dim_patients(raw["patients"]), conditions, codes


def patient_diagnoses(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return cohorts.patient_diagnoses(*_cohort_inputs(spark, source_dir, fmt, keyed=True))


def diagnosis_cohort(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "asthma",
    codes: Sequence[str] = ("E11.9",),
    as_of=None,
    fmt: str = "parquet",
) -> DataFrame:
    """Patients whose diagnoses match `pattern` (ignoring case) or one of `codes`."""
    return cohorts.diagnosis_cohort(*_cohort_inputs(spark, source_dir, fmt), pattern, codes, run_date(spark, as_of))


def diabetes_registry(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    """The diabetes registry over the extracts as given, also as `global_temp.vw_extract_diabetes_registry`."""
    return cohorts.publish_view(_registry(spark, source_dir, as_of, fmt), EXTRACT_REGISTRY_VIEW)


def _registry(spark: SparkSession, source_dir: str, as_of, fmt: str) -> DataFrame:
    """The diabetes registry for further use, without a view."""
    return diagnosis_cohort(spark, source_dir, DIABETES_PATTERN, DIABETES_CODES, as_of, fmt)


def registry_comorbidities(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Other diagnoses of diabetes registry patients, and their share there and among all other patients."""
    return comorbidities.registry_comorbidities(*_cohort_inputs(spark, source_dir, fmt))


def registry_lab_control(spark: SparkSession, source_dir: str, threshold: float = 7.0, fmt: str = "parquet") -> DataFrame:
    """Diabetes registry patients whose latest HbA1c is above `threshold` percent."""
    observations = fact_observations(spark, source_dir, fmt)
    return comorbidities.registry_lab_control(*_cohort_inputs(spark, source_dir, fmt), observations, threshold)


def registry_cost_comparison(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each registry patient's claim cost beside that of the most similar patient outside the registry."""
    patients = first_patient_records(_raw(spark, source_dir, fmt, ["patients"])["patients"], ["gender", "birth_date"])
    members = comorbidities.registry_patients(*_cohort_inputs(spark, source_dir, fmt))
    return matching.registry_cost_comparison(patients, members, fact_encounters(spark, source_dir, fmt))


# Staging, export and publishing


def export_patient_records(spark: SparkSession, source_dir: str, export_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write each patient's whole record as one JSON document, in gzip files, and read the documents back."""
    export_dir = export_dir or f"{new_work_dir(spark, 'patient_records')}/json"
    raw = _raw(spark, source_dir, fmt, ["patients", "encounters", "conditions", "observations"])
    documents = records.patient_records(
        first_patient_records(raw["patients"], ["first_name", "last_name", "gender", "birth_date"]),
        facts.fact_encounters(raw["encounters"]),
        facts.fact_conditions(raw["conditions"]),
        facts.fact_observations(raw["observations"]),
        dimensions.dim_clinical_codes(raw["conditions"], raw["observations"]),
    )
    documents.write.json(export_dir, compression="gzip")
    return spark.read.schema(documents.schema).json(export_dir)


def build_star_schema(spark: SparkSession, source_dir: str, stage_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stage the seven warehouse tables and report each table's row count as read back."""
    return _build_star_schema(spark, source_dir, stage_dir or new_work_dir(spark, "staged"), fmt)


def export_staged_csv(
    spark: SparkSession, source_dir: str, export_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stage the star schema, export each table as headered CSV and check the typed round trip."""
    work = new_work_dir(spark, "export")
    stage = f"{work}/staged"
    _build_star_schema(spark, source_dir, stage, fmt).collect()
    return export_csv(spark, read_staged(spark, stage), export_dir or f"{work}/csv")


def reload_warehouse(
    spark: SparkSession, source_dir: str, publish_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stage the star schema, then replace every published table, dimensions first."""
    work = new_work_dir(spark, "reload")
    stage = f"{work}/staged"
    _build_star_schema(spark, source_dir, stage, fmt).collect()
    return _reload(spark, stage, publish_dir or f"{work}/published")


# Quality rules


def _tables(spark: SparkSession, source_dir: str, fmt: str, job: str):
    """The raw extracts and the seven tables staged once under a fresh work folder.

    The gate runs six rules over all tables, so they scan compact staged Parquet instead of
    re-deriving keys and dictionaries from the extracts for every rule.
    """
    stage = f"{new_work_dir(spark, job)}/staged"
    _build_star_schema(spark, source_dir, stage, fmt).collect()
    return read_extracts(spark, source_dir, fmt), read_staged(spark, stage)


def check_future_births(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    return quality.check_future_births(dim_patients(spark, source_dir, fmt), run_date(spark, as_of))


def check_missing_patient_ids(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return quality.check_missing_patient_ids(dim_patients(spark, source_dir, fmt))


def check_negative_costs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return quality.check_negative_costs(_raw(spark, source_dir, fmt, ["encounters"])["encounters"])


def _lazy_tables(spark: SparkSession, source_dir: str, fmt: str):
    """The raw extracts and the seven tables as lazy plans over them.

    A single rule reads only a few columns of each table, so deriving them in its own plan
    (column-pruned scans, each table once) is cheaper than writing all tables first.
    """
    raw = read_extracts(spark, source_dir, fmt)
    return raw, star_schema(raw)


def check_primary_keys(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return quality.check_primary_keys(_lazy_tables(spark, source_dir, fmt)[1])


def check_foreign_keys(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return quality.check_foreign_keys(_lazy_tables(spark, source_dir, fmt)[1])


def check_types(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    raw, tables = _lazy_tables(spark, source_dir, fmt)
    return quality.check_types(raw, tables)


def quality_gate(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    """The six-rule report over the staged tables; raises when any rule finds violations."""
    report = materialize(quality_report(spark, source_dir, as_of, fmt))
    quality.enforce_gate(report)
    return report


def quality_report(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    """The six-rule report over the staged tables, whatever it finds."""
    raw, tables = _tables(spark, source_dir, fmt, "quality_gate")
    return quality.quality_report(raw, tables, run_date(spark, as_of))


# Roll-ups


def monthly_encounter_costs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Visits, patients and costs per start month, through the date dimension."""
    raw = _raw(spark, source_dir, fmt, ["encounters", "conditions", "observations"])
    calendar = dimensions.dim_date(raw["encounters"], raw["conditions"], raw["observations"])
    return rollups.monthly_encounter_costs(facts.fact_encounters(raw["encounters"]), calendar)


def approx_cost_quantiles_by_class(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return rollups.approx_cost_quantiles_by_class(fact_encounters(spark, source_dir, fmt))


def approx_registry_patients_by_state(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    return rollups.approx_patients_by_state(_registry(spark, source_dir, as_of, fmt))


# Risk model


def _features(spark: SparkSession, source_dir: str, as_of, fmt: str) -> DataFrame:
    raw = _raw(spark, source_dir, fmt, ["patients", "encounters"])
    return features.patient_features(
        dimensions.dim_patients(raw["patients"]), facts.fact_encounters(raw["encounters"]), run_date(spark, as_of)
    )


def patient_features(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    return _features(spark, source_dir, as_of, fmt)


def mock_risk_label(
    spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED, fmt: str = "parquet"
) -> DataFrame:
    labelled = features.with_mock_label(_features(spark, source_dir, as_of, fmt), seed)
    return labelled.select("patient_id", "risk_prob", "label")


def feature_standardization(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    return features.feature_statistics(_features(spark, source_dir, as_of, fmt))


def _fit_and_save(spark: SparkSession, source_dir: str, as_of, seed: int, fmt: str, model_dir: str):
    examples = features.with_mock_label(_features(spark, source_dir, as_of, fmt), seed)
    model = risk_model.train_risk_model(examples)
    risk_model.save_risk_model(model, model_dir)
    return model


def train_risk_model(
    spark: SparkSession,
    source_dir: str,
    as_of=None,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Fit and save the model; one row per term with its coefficient and scaling statistics."""
    model_dir = model_dir or f"{new_work_dir(spark, 'risk_model')}/model"
    return _fit_and_save(spark, source_dir, as_of, seed, fmt, model_dir).terms(spark)


def _scored_patients(spark: SparkSession, source_dir: str, as_of, seed: int, fmt: str, work: str) -> DataFrame:
    """Train and save a model, load it back, write the scored patient dimension, read it back."""
    as_of = run_date(spark, as_of)
    _fit_and_save(spark, source_dir, as_of, seed, fmt, f"{work}/model")
    pipeline = risk_model.load_risk_model(spark, f"{work}/model")
    raw = _raw(spark, source_dir, fmt, ["patients", "encounters"])
    scored = scoring.score_patients(
        pipeline, dimensions.dim_patients(raw["patients"]), facts.fact_encounters(raw["encounters"]), as_of
    )
    write_table(scored, "dim_patients", f"{work}/scored/dim_patients")
    return read_table(spark, "dim_patients", f"{work}/scored/dim_patients")


def score_patients(
    spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED, fmt: str = "parquet"
) -> DataFrame:
    """dim_patients with every row's probability of the positive class as risk_score."""
    return _scored_patients(spark, source_dir, as_of, seed, fmt, new_work_dir(spark, "score"))


def model_round_trip(
    spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED, fmt: str = "parquet"
) -> DataFrame:
    """Scores from the fitted model and from the same model saved and loaded in a fresh session."""
    work = new_work_dir(spark, "round_trip")
    _features(spark, source_dir, as_of, fmt).write.parquet(f"{work}/features")
    rows = spark.read.parquet(f"{work}/features")
    model = risk_model.train_risk_model(features.with_mock_label(rows, seed))
    risk_model.positive_probability(model.pipeline, rows, "score_saved").write.parquet(f"{work}/scores")
    risk_model.save_risk_model(model, f"{work}/model")
    other = spark.newSession()
    loaded = risk_model.load_risk_model(other, f"{work}/model")
    both = risk_model.positive_probability(loaded, other.read.parquet(f"{work}/scores"), "score_loaded")
    return both.select("patient_id", "score_saved", "score_loaded")


def attach_risk_score(
    spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED, fmt: str = "parquet"
) -> DataFrame:
    """Merge fresh scores into dim_patients by patient id, written to a new location."""
    work = new_work_dir(spark, "attach")
    scores = _scored_patients(spark, source_dir, as_of, seed, fmt, work)
    merged = scoring.attach_risk_score(dim_patients(spark, source_dir, fmt), scores)
    write_table(merged, "dim_patients", f"{work}/merged/dim_patients")
    return read_table(spark, "dim_patients", f"{work}/merged/dim_patients")


def scored_diabetes_registry(
    spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED, fmt: str = "parquet"
) -> DataFrame:
    """The registry over the scored patient dimension, as dashboards see it after a daily run."""
    as_of = run_date(spark, as_of)
    scored = _scored_patients(spark, source_dir, as_of, seed, fmt, new_work_dir(spark, "scored_registry"))
    _, conditions, codes = _cohort_inputs(spark, source_dir, fmt)
    registry = cohorts.diabetes_registry(scored, conditions, codes, as_of)
    return cohorts.publish_view(registry, SCORED_REGISTRY_VIEW)


def evaluate_risk_model(
    spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED, fmt: str = "parquet"
) -> DataFrame:
    """Log loss and area under the curve of the risk model, by five-fold cross-validation."""
    examples = features.with_mock_label(_features(spark, source_dir, as_of, fmt), seed)
    return evaluation.evaluate_risk_model(examples, new_work_dir(spark, "evaluation"))


def readmission_outcomes(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    """Whether the patient of each inpatient stay was readmitted within 30 days."""
    return readmissions.readmission_outcomes(fact_encounters(spark, source_dir, fmt), run_date(spark, as_of))


def predict_readmissions(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    """Each inpatient discharge with its probability of readmission within 30 days."""
    patients = first_patient_records(_raw(spark, source_dir, fmt, ["patients"])["patients"], ["birth_date"])
    return readmission_model.predict_readmissions(
        patients, fact_encounters(spark, source_dir, fmt), run_date(spark, as_of), new_work_dir(spark, "readmissions")
    )


# Publishing what passes the quality rules


def publish_clean_warehouse(
    spark: SparkSession,
    source_dir: str,
    publish_dir: str | None = None,
    as_of=None,
    seed: int = DEFAULT_SEED,
    fmt: str = "parquet",
) -> DataFrame:
    """Score the patients, set aside every row that breaks a quality rule, and publish the rest."""
    work, as_of = new_work_dir(spark, "clean_publish"), run_date(spark, as_of)
    model = _fit_and_save(spark, source_dir, as_of, seed, fmt, f"{work}/model")
    return clean_publish.publish_clean_warehouse(
        spark, read_extracts(spark, source_dir, fmt), model.pipeline, as_of, publish_dir or f"{work}/published", work
    )


def published_registry(
    spark: SparkSession,
    source_dir: str,
    publish_dir: str | None = None,
    as_of=None,
    seed: int = DEFAULT_SEED,
    fmt: str = "parquet",
) -> DataFrame:
    """Publish the clean warehouse with the view `vw_diabetes_registry` over it, read by another session."""
    publish_dir = publish_dir or f"{new_work_dir(spark, 'registry')}/published"
    publish_clean_warehouse(spark, source_dir, publish_dir, as_of, seed, fmt)
    view = publish_registry_view(spark, publish_dir, configured_date(spark, as_of))
    return spark.newSession().table(view)


def registry_dashboard(
    spark: SparkSession, source_dir: str, as_of=None, seed: int = DEFAULT_SEED, fmt: str = "parquet"
) -> DataFrame:
    """Patients, mean age and mean risk of the published registry by state, gender and diagnosis, with totals."""
    return registry_reports.registry_dashboard(published_registry(spark, source_dir, None, as_of, seed, fmt))


def deidentify_warehouse(
    spark: SparkSession,
    source_dir: str,
    release_dir: str | None = None,
    secret: bytes | None = None,
    as_of=None,
    seed: int = DEFAULT_SEED,
    fmt: str = "parquet",
) -> DataFrame:
    """Publish the clean warehouse and release it to researchers under pseudonyms."""
    work, as_of = new_work_dir(spark, "release"), run_date(spark, as_of)
    publish_clean_warehouse(spark, source_dir, f"{work}/published", as_of, seed, fmt)
    return research_release.deidentify_warehouse(spark, f"{work}/published", release_dir or f"{work}/released", as_of, secret)


# The daily run


def run_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    as_of=None,
    seed: int = DEFAULT_SEED,
    fmt: str = "parquet",
) -> DataFrame:
    """Transform, train, score, check and load; one status row per step."""
    return daily_refresh.run_daily_refresh(
        spark, source_dir, work_dir or new_work_dir(spark, "daily"), run_date(spark, as_of), seed, fmt=fmt
    )


# Further roll-ups for dashboards


def provider_workload(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Visits, distinct patients and claim cost per provider."""
    raw = _raw(spark, source_dir, fmt, ["encounters", "providers"])
    return rollups.provider_workload(facts.fact_encounters(raw["encounters"]), dimensions.dim_providers(raw["providers"]))


def registry_onset_by_year(spark: SparkSession, source_dir: str, as_of=None, fmt: str = "parquet") -> DataFrame:
    """Diabetes registry patients counted by the year of their first known diagnosis."""
    return rollups.registry_onset_by_year(_registry(spark, source_dir, as_of, fmt))


def lab_value_summary(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Distribution of numeric measurements per observation code and unit."""
    raw = _raw(spark, source_dir, fmt, ["observations"])
    return rollups.lab_value_summary(facts.fact_observations_unkeyed(raw["observations"]))


def latest_lab_values(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each patient's most recent numeric value per observation code and unit."""
    return rollups.latest_numeric_values(fact_observations(spark, source_dir, fmt))


def encounter_length_of_stay(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Distribution of stay length in days per encounter class."""
    return rollups.encounter_length_of_stay(fact_encounters(spark, source_dir, fmt))
