"""Bringing the published warehouse up to date from newly arrived extract rows alone.

New patients, providers and facts are written beside the existing files, which stay as they are; the new
version lists both. Surrogate keys continue the numbering. Only the two small dimensions are written
anew: the calendar grows to cover new dates, and a code known from observations alone takes the
description of its first diagnosis once one arrives. The result equals a rebuild over all extracts.

The version that adds a batch also records its name, in the same step. A run that stops before that has
changed nothing, and a batch that is recorded is never applied again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_cohorts.functions.dates import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, UNKNOWN_DATE, UNKNOWN_DATE_KEY
from spark_cohorts.operators import dimensions
from spark_cohorts.plans.star_schema import star_schema
from spark_cohorts.schemas import LOAD_ORDER, PRIMARY_KEYS
from spark_cohorts.sources.staged import write_staged
from spark_cohorts.sources.versions import current_version, new_run, read_version, switch_version

NUMBERED = ("fact_conditions", "fact_observations")
REBUILT = ("dim_clinical_codes", "dim_date")
DATE_KEYS = {"fact_encounters": ("start_date_id", "stop_date_id"), "fact_conditions": ("start_date_id",), "fact_observations": ("date_id",)}
REPORT_SCHEMA = "table_name string, earlier_rows long, added_rows long, changed_rows long, row_count long"


def merge_codes(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """The code dictionary over both batches, with `changed` where an earlier entry was replaced.

    An entry from a diagnosis always stands; one from observations gives way to the first diagnosis
    of its code. Of two entries from the same source, the earlier batch holds the first row.
    """
    old, new = [df.select("code", F.struct("description", "code_type").alias(side)) for df, side in ((earlier, "old"), (arrived, "new"))]
    gives_way = (F.col("old.code_type") == dimensions.OBSERVATION_VOCABULARY) & (F.col("new.code_type") == dimensions.CONDITION_VOCABULARY)
    entry = F.when(F.col("old").isNull() | F.coalesce(gives_way, F.lit(False)), F.col("new")).otherwise(F.col("old"))
    merged = old.join(new, "code", "full").select("code", "old", entry.alias("entry"))
    return merged.select("code", "entry.*", (F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("entry"))).alias("changed"))


def _calendar_span(tables: Mapping[str, DataFrame]) -> tuple | None:
    """The first and last fact date behind the existing calendar, or None when no fact has a known date."""
    day, next_to_unknown = F.col("full_date"), F.datediff("full_date", F.lit(UNKNOWN_DATE)).isin(-1, 1)
    others = F.when(day != UNKNOWN_DATE, day)
    lo, hi, real = tables["dim_date"].agg(F.min(others), F.max(others), F.max(next_to_unknown)).first()
    if lo is None or real:  # 1900-01-01 is a fact date too, not only the key of unknown dates
        return min(lo or UNKNOWN_DATE, UNKNOWN_DATE), max(hi or UNKNOWN_DATE, UNKNOWN_DATE)
    if (lo, hi) == (DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY):
        known = [tables[name].where(F.col(key) != UNKNOWN_DATE_KEY) for name, keys in DATE_KEYS.items() for key in keys]
        if all(rows.isEmpty() for rows in known):
            return None
    return lo, hi


def apply_batch(spark: SparkSession, publish_dir: str, raw: Mapping[str, DataFrame], batch: str) -> DataFrame:
    """Add the extract rows of `batch` to the current version; one report row per table.

    `batch` names the delivery. Applying a recorded name again changes nothing.
    """
    before = current_version(spark, publish_dir)
    missing = [name for name in LOAD_ORDER if name not in before.tables]
    if missing:
        raise ValueError(f"no warehouse to refresh: {missing} have not been published")
    earlier = {name: read_version(spark, publish_dir, before, name) for name in LOAD_ORDER}
    rows = {name: table.count() for name, table in earlier.items()}
    if batch in before.batches:
        return spark.createDataFrame([(name, n, 0, 0, n) for name, n in rows.items()], REPORT_SCHEMA)

    tables = star_schema(raw)
    for name in NUMBERED:
        key = PRIMARY_KEYS[name]
        last = earlier[name].agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        tables[name] = tables[name].withColumn(key, F.col(key) + last)
    codes = merge_codes(earlier["dim_clinical_codes"], tables["dim_clinical_codes"])
    span = dimensions.known_date_span(raw["encounters"], raw["conditions"], raw["observations"])
    if known := _calendar_span(earlier):
        lo, hi = [F.lit(day) for day in known]
        span = span.select(F.least("lo", lo).alias("lo"), F.greatest("hi", hi).alias("hi"))
    tables |= {"dim_clinical_codes": codes, "dim_date": dimensions.fact_calendar(span)}

    run = new_run()
    write_staged(tables, f"{publish_dir.rstrip('/')}/{run}")
    paths = {name: [*([] if name in REBUILT else before.tables[name]), f"{run}/{name}"] for name in LOAD_ORDER}
    changed = codes.where("changed").count()
    after = switch_version(spark, publish_dir, before, paths, [batch])
    report = []
    for name, n in rows.items():
        now = read_version(spark, publish_dir, after, name).count()
        report.append((name, n, now - n, changed if name == "dim_clinical_codes" else 0, now))
    return spark.createDataFrame(report, REPORT_SCHEMA)
