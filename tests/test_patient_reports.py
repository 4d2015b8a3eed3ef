"""Registry reports, matching, the readmission model, the research release and patient records against plain versions."""

import datetime as dt
import hashlib
import hmac
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from spark_cohorts.operators.matching import nearest_controls
from spark_cohorts.operators.registry_reports import registry_changes, registry_dashboard
from spark_cohorts.plans import jobs
from spark_cohorts.plans.readmission_model import predict_readmissions
from spark_cohorts.plans.research_release import deidentify_warehouse, key_blocks, pseudonym
from spark_cohorts.plans.risk_model import load_risk_model, positive_probability
from spark_cohorts.sources.versions import earlier_version, read_published

REGISTRY = "patient_id string, state string, gender string, age int, risk_score double, diagnosis string, start_date_id int"
SPLITS = ("state", "gender", "diagnosis")


def _registry(seed, patients=60):
    """Made-up registry rows; states, genders, ages and diagnoses can be unknown."""
    draw, rows = random.Random(seed), []
    for i in range(patients):
        who = (f"p{i}", draw.choice(["A", "a", None]), draw.choice(["F", "M", None]), draw.choice([None, 40, 71]), draw.random())
        rows += {(*who, draw.choice(["x", "y", None]), draw.choice([20200101, 20210101])) for _ in range(draw.randint(1, 4))}
    return rows


def test_dashboard_counts_each_patient_once_in_every_grouping(spark):
    rows = _registry(1)
    groups = defaultdict(dict)
    for patient, state, gender, age, risk, diagnosis, _ in rows:
        values = dict(zip(SPLITS, (state, gender, diagnosis), strict=True))
        for size in range(4):
            for split in itertools.combinations(SPLITS, size):
                key = (",".join(split), *[values[name] if name in split else None for name in SPLITS])
                groups[key][patient] = (age, risk)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in registry_dashboard(spark.createDataFrame(rows, REGISTRY)).collect()}
    assert set(got) == set(groups)
    for key, people in groups.items():
        ages = [age for age, _ in people.values() if age is not None]
        assert got[key][0] == len(people)
        assert got[key][1] == (pytest.approx(sum(ages) / len(ages)) if ages else None)
        assert got[key][2] == pytest.approx(sum(risk for _, risk in people.values()) / len(people))
    assert [tuple(r) for r in registry_dashboard(spark.createDataFrame([], REGISTRY)).collect()] == [("", None, None, None, 0, None, None)]


def test_changes_equal_set_differences(spark):
    earlier = _registry(1)
    later = [(*row[:4], row[4] / 2, *row[5:]) for row in earlier if row[0] != "p3" and not (row[0] < "p2" and row[5] == "x")]
    later += [("new", "A", "F", 1, 0.5, None, 20200101), ("p5", *next(r for r in later if r[0] == "p5")[1:5], "z", 20200101)]
    got = {r.patient_id: tuple(r)[1:] for r in registry_changes(*[spark.createDataFrame(r, REGISTRY) for r in (earlier, later)]).collect()}
    sides = [{p: {r[5:] for r in rows if r[0] == p} for p in {r[0] for r in rows}} for rows in (earlier, later)]
    risks = [{r[0]: r[4] for r in rows} for rows in (earlier, later)]
    assert set(got) == set(sides[0]) | set(sides[1])
    for patient, row in got.items():
        old, new = [side.get(patient, set()) for side in sides]
        change = "joined" if not old else "left" if not new else "updated" if old != new else "kept"
        assert row == (change, len(new - old), len(old - new), *[risk.get(patient) for risk in risks])
    assert {row[0] for row in got.values()} == {"joined", "left", "updated", "kept"}


def test_the_older_then_the_smaller_id_wins_between_equally_near_controls(spark):
    people = "patient_id string, gender string, birth_date date"
    day = dt.date(2000, 1, 10)
    near = [("b", "F", day - dt.timedelta(2)), ("a", "F", day - dt.timedelta(2)), ("0", "F", day + dt.timedelta(2)), ("m", "M", day), ("n", None, day)]
    wanted = [("w", "F", day), ("w2", "F", day + dt.timedelta(1)), ("w3", "X", day), ("w4", None, day), ("w5", "M", None)]
    got = {tuple(r) for r in nearest_controls(spark.createDataFrame(wanted, people), spark.createDataFrame(near, people)).collect()}
    assert got == {("F", day, "a", 2), ("F", day + dt.timedelta(1), "0", 1)}


ENCOUNTERS = "encounter_id string, patient_id string, start_date_id int, stop_date_id int, encounter_class string, total_cost decimal(10,2)"


def _key(day):
    return int(day.strftime("%Y%m%d")) if day else 19000101


def test_readmission_features_hold_only_what_was_known_at_discharge(spark, tmp_path):
    draw, as_of, first = random.Random(4), dt.date(2024, 6, 30), dt.date(2023, 1, 1)
    visits = {}
    for i in range(500):
        start = first + dt.timedelta(days=draw.randrange(540))
        stop = start + dt.timedelta(days=draw.choice([0, 1, 9])) if draw.random() > 0.05 else None
        cost = draw.choice([None, Decimal(draw.randrange(10**5)) / 100])
        visits[f"e{i}"] = (draw.choice(["hot"] * 6 + ["a", "b", "c", None]), start, stop, draw.choice(["inpatient", "wellness"]), cost)
    rows = [(e, p, _key(a), _key(z), kind, cost) for e, (p, a, z, kind, cost) in visits.items()]
    encounters = spark.createDataFrame(rows + rows[:40], ENCOUNTERS)
    born = {"hot": dt.date(1950, 1, 1), "a": dt.date(2000, 2, 29), "b": None}
    patients = spark.createDataFrame(list(born.items()), "patient_id string, birth_date date")
    found = predict_readmissions(patients, encounters, as_of, str(tmp_path))
    got = {r.encounter_id: r for r in found.collect()}
    assert set(got) == {e for e, (_, _, stop, kind, _) in visits.items() if stop and kind == "inpatient"}
    ages = {e: (visits[e][2] - born[visits[e][0]]).days / 365.25 for e in got if born.get(visits[e][0])}
    for e, row in got.items():
        patient, _, stop, _, cost = visits[e]
        known = [c for p, _, z, _, c in visits.values() if p == patient and z and z <= stop] if patient else [cost]
        assert (row.prior_visits, row.prior_cost) == (len(known), sum(c or 0 for c in known))
        assert row.age == pytest.approx(ages.get(e, sum(ages.values()) / len(ages)))
        assert 0 < row.readmission_risk < 1
    again = positive_probability(load_risk_model(spark, f"{tmp_path}/model"), found.drop("readmission_risk"), "risk")
    assert {r.encounter_id: r.risk for r in again.collect()} == {e: r.readmission_risk for e, r in got.items()}
    alike = encounters.where("patient_id = 'hot'").limit(1).replace("wellness", "inpatient")
    alone = predict_readmissions(patients, alike, as_of, str(tmp_path / "alone")).collect()
    assert all(r.readmission_risk is None for r in alone)


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    publish = str(tmp_path_factory.mktemp("release") / "published")
    jobs.publish_clean_warehouse(spark, odd_dir, publish).collect()
    return publish


def test_released_tables_hold_pseudonyms_only(spark, published, tmp_path):
    secret = b"made up for this test"
    counts = {r.patient_key: r for r in deidentify_warehouse(spark, published, str(tmp_path), "2024-06-30", secret).collect()}
    tables = read_published(spark, published)
    ids = {r[0] for r in tables["dim_patients"].select("patient_id").collect()}
    assert set(counts) == {hmac.new(secret, i.encode(), hashlib.sha256).hexdigest() for i in ids}
    ids |= {r[0] for r in tables["fact_encounters"].select("encounter_id").collect()}
    for name, counted in (("dim_patients", None), ("fact_encounters", "encounters"), ("fact_conditions", "conditions"), ("fact_observations", "observations")):
        rows = spark.read.parquet(f"{tmp_path}/{name}").collect()
        assert len(rows) == tables[name].count()
        assert not any(value in ids or value == secret for row in rows for value in row if isinstance(value, (str, bytearray)))
        if counted:
            assert len(rows) == sum(getattr(r, counted) for r in counts.values())
    assert all(r.age is None or r.age <= 90 for r in counts.values())


def test_the_secret_is_in_no_plan(spark):
    secret = b"made up for this test"
    keys = key_blocks(spark, secret)
    rows = spark.createDataFrame([("a",), (None,)], "id string").crossJoin(keys)
    rows = rows.select(pseudonym(rows["id"]).alias("key"))
    assert {r.key for r in rows.collect()} == {hmac.new(secret, b"a", hashlib.sha256).hexdigest(), None}
    plan = rows._jdf.queryExecution().toString().lower()
    blocks = [bytes(block) for block in keys.first()]
    assert not any(text in plan for text in (secret.decode(), blocks[0].hex(), blocks[1].hex()))
    with pytest.raises(ValueError):
        key_blocks(spark, b"short")


def test_versions_that_were_never_published_are_refused(spark, published):
    assert earlier_version(spark, published, 1).number == 1
    with pytest.raises(LookupError):
        earlier_version(spark, published, 7)


def test_patient_records_hold_every_fact_in_order(spark, odd_dir):
    got = {r.patient_id: r for r in jobs.export_patient_records(spark, odd_dir).collect()}
    names = {r.code: r.description for r in jobs.dim_clinical_codes(spark, odd_dir).collect()}
    people = {r.patient_id for r in jobs.dim_patients(spark, odd_dir).collect()} - {None}
    lists = {name: {p: [] for p in people} for name in ("visits", "diagnoses", "measurements")}
    seen = set()
    for r in jobs.fact_encounters(spark, odd_dir).collect():
        if r.patient_id in people and r.encounter_id and r.encounter_id not in seen:
            seen.add(r.encounter_id)
            lists["visits"][r.patient_id].append((r.encounter_id, r.start_date_id, r.stop_date_id, r.encounter_class, r.total_cost))
    for r in jobs.fact_conditions(spark, odd_dir).collect():
        if r.patient_id in people:
            entry = (r.condition_id, r.encounter_id, r.start_date_id, r.condition_code, names.get(r.condition_code))
            lists["diagnoses"][r.patient_id].append(entry)
    for r in jobs.fact_observations(spark, odd_dir).collect():
        if r.patient_id in people:
            entry = (r.observation_id, r.encounter_id, r.date_id, r.observation_code, names.get(r.observation_code), r.numeric_value, r.text_value, r.units)
            lists["measurements"][r.patient_id].append(entry)
    order = {"visits": lambda v: (v[1], v[0]), "diagnoses": lambda v: (v[2], v[0]), "measurements": lambda v: (v[2], v[0])}
    assert set(got) == people
    for name, by_patient in lists.items():
        for patient, entries in by_patient.items():
            assert [tuple(entry) for entry in got[patient][name]] == sorted(entries, key=order[name])


def test_patient_records_are_compressed(spark, odd_dir, tmp_path):
    jobs.export_patient_records(spark, odd_dir, f"{tmp_path}/records")
    files = list((tmp_path / "records").glob("part-*"))
    assert files and all(file.name.endswith(".json.gz") for file in files)
