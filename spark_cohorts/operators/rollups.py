"""Roll-ups and approximate summaries over the facts and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_cohorts.operators.joins import MAX_BROADCAST_DAYS, bounded_broadcast

# Relative accuracy of the percentile sketch: rank error at most cost_rows / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def monthly_encounter_costs(fact_encounters: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Visits, distinct patients and summed costs per calendar month of the start date.

    The calendar is broadcast after a size check (it is bounded by the number of days), so
    the visit facts are not shuffled for the join. The single distinct count is planned as
    one aggregate keyed by (year, month, patient), combined map-side.
    """
    days = bounded_broadcast(dim_date.select("date_id", "year", "month"), MAX_BROADCAST_DAYS)
    visits = fact_encounters.select("patient_id", "start_date_id", "total_cost", "base_cost").join(
        days, F.col("start_date_id") == F.col("date_id"), "inner"
    )
    return visits.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient_id").alias("patients"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("base_cost").alias("base_cost"),
    )


def approx_cost_quantiles_by_class(fact_encounters: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile claim cost per encounter class, in one pass."""
    cost = F.col("total_cost").cast("double")
    summary = fact_encounters.groupBy("encounter_class").agg(
        F.count(cost).alias("cost_rows"),
        F.percentile_approx(cost, list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return summary.select(
        "encounter_class",
        "cost_rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_patients_by_state(registry: DataFrame) -> DataFrame:
    """Estimated distinct patients per state of a cohort; a null state is one group."""
    return registry.groupBy("state").agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("approx_patients")
    )


def provider_workload(fact_encounters: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Visits, distinct patients and claim cost per provider, with the provider's details.

    Visits are aggregated per provider id first, combined map-side, so a provider holding a
    large share of all visits is one row per task before the shuffle; only then is the small
    per-provider result joined to the provider dimension. Visits with no provider id form
    one group with null details; ids with no provider row keep null details too.
    """
    per_provider = fact_encounters.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient_id").alias("patients"),
        F.sum("total_cost").alias("total_cost"),
    )
    providers = dim_providers.filter(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.min("name").alias("name"),
        F.min("specialty").alias("specialty"),
        F.min("organization_id").alias("organization_id"),
    )
    return per_provider.join(providers, "provider_id", "left").select(
        "provider_id", "name", "specialty", "organization_id", "encounters", "patients", "total_cost"
    )


def registry_onset_by_year(registry: DataFrame) -> DataFrame:
    """Registry patients by the year of their earliest known onset (unknown days excluded).

    Each patient's first onset key is found with a map-side combined minimum, then patients
    are counted per year: two small aggregates, no window.
    """
    known = registry.filter(F.col("patient_id").isNotNull() & (F.col("start_date_id") != F.lit(19000101)))
    first = known.groupBy("patient_id").agg(F.min("start_date_id").alias("_first"))
    return first.groupBy((F.col("_first") / 10000).cast("int").alias("onset_year")).agg(
        F.count(F.lit(1)).alias("new_patients")
    )


def lab_value_summary(fact_observations: DataFrame) -> DataFrame:
    """Per observation code and unit: count, mean, deviation, range and approximate median.

    Every statistic combines map-side, so the code holding the largest share of rows costs no more
    than any other. Patients are counted in an aggregate of their own: beside the others, Spark
    would keep one percentile sketch for every patient, code and unit.
    """
    numeric = fact_observations.filter(F.col("numeric_value").isNotNull())
    patients = numeric.groupBy("observation_code", "units").agg(F.countDistinct("patient_id").alias("patients"))
    summary = numeric.groupBy("observation_code", "units").agg(
        F.count(F.lit(1)).alias("values"),
        F.avg("numeric_value").alias("mean"),
        F.stddev_pop("numeric_value").alias("std"),
        F.min("numeric_value").alias("min"),
        F.max("numeric_value").alias("max"),
        F.percentile_approx("numeric_value", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )
    same = [F.col(f"s.{key}").eqNullSafe(F.col(f"p.{key}")) for key in ("observation_code", "units")]
    return summary.alias("s").join(patients.alias("p"), same).select(
        "s.observation_code", "s.units", "values", "patients", "mean", "std", "min", "max", "approx_median"
    )


def latest_numeric_values(fact_observations: DataFrame) -> DataFrame:
    """Per patient, observation code and unit: the most recent numeric value and its day.

    Among values on the same day the one later in input order (higher observation_id) wins;
    unknown days (19000101) rank before every known day. Day key and observation_id are joined
    into one wide decimal, which holds all of both, so `max_by` runs as a hash aggregate
    combined map-side: a code holding a large share of all rows needs no sort and no window.
    """
    rows = fact_observations.filter(F.col("numeric_value").isNotNull() & F.col("patient_id").isNotNull())
    day = F.when(F.col("date_id") == 19000101, 0).otherwise(F.col("date_id")).cast("decimal(9,0)")
    order = day * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("observation_id").cast("decimal(19,0)")
    ranked = rows.withColumn("_order", order)
    return ranked.groupBy("patient_id", "observation_code", "units").agg(
        F.max_by("numeric_value", "_order").alias("latest_value"),
        F.max_by("date_id", "_order").alias("latest_date_id"),
        F.count(F.lit(1)).alias("values"),
    )


def _key_to_date(key):
    return F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100), key % 100)


def encounter_length_of_stay(fact_encounters: DataFrame) -> DataFrame:
    """Per encounter class: stay length in days (stop day minus start day) of visits with both days known.

    Visits whose start or stop key is the unknown-date key are left out and counted in
    `unknown_days`. One pass; every statistic combines map-side.
    """
    known = (F.col("start_date_id") != F.lit(19000101)) & (F.col("stop_date_id") != F.lit(19000101))
    days = F.when(known, F.datediff(_key_to_date(F.col("stop_date_id")), _key_to_date(F.col("start_date_id"))))
    stays = fact_encounters.select("encounter_class", days.alias("_days"))
    return stays.groupBy("encounter_class").agg(
        F.count("_days").alias("visits"),
        F.count_if(F.col("_days").isNull()).alias("unknown_days"),
        F.avg("_days").alias("mean_days"),
        F.max("_days").alias("max_days"),
        F.percentile_approx("_days", 0.5, QUANTILE_ACCURACY).alias("approx_median_days"),
        F.percentile_approx("_days", 0.9, QUANTILE_ACCURACY).alias("approx_p90_days"),
    )
