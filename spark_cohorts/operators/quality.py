"""Data-quality rules and the gate that blocks publication.

Every rule is a DataFrame of violations, so it can be inspected, joined or counted, and the
gate reduces each to one number. Rules scan their tables with one aggregate each where they
can (all length limits of a table in one pass), and key checks aggregate before they join:
child references are first reduced to (value, rows) pairs, combined map-side, so a hot key
is one row by the time it meets the parent table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spark_cohorts.functions.dates import as_date, iso_date, leading_iso_date
from spark_cohorts.functions.numbers import parse_number, to_money
from spark_cohorts.functions.text import blank_to_null, present
from spark_cohorts.operators.dimensions import dim_patients_columns
from spark_cohorts.operators.facts import fact_encounters_columns
from spark_cohorts.operators.joins import bounded_broadcast
from spark_cohorts.schemas import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, text_columns, text_limit

# Blocks of 64 integer keys that hold a repeat; each row takes under 100 bytes.
MAX_BROADCAST_BLOCKS = 500_000


class QualityGateError(RuntimeError):
    """Raised after the report when any rule found violations; nothing may be published."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failed = ", ".join(f"{r['rule']}={r['violations']}" for r in report_rows if not r["passed"])
        super().__init__(f"data quality gate failed: {failed}")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_future_births(dim_patients: DataFrame, as_of) -> DataFrame:
    """Patient rows born after as_of; a birth on as_of and unknown births pass."""
    return dim_patients.filter(F.col("birth_date") > as_date(as_of)).select("patient_id", "birth_date")


def check_missing_patient_ids(dim_patients: DataFrame) -> DataFrame:
    """One row: how many patient rows have no identifier."""
    return dim_patients.agg(F.count_if(F.col("patient_id").isNull()).alias("violations")).select(
        F.lit("dim_patients").alias("table_name"), "violations"
    )


def has_negative_cost(base: Column, total: Column) -> Column:
    """Whether either cost, as written in the extract, is below zero."""
    return F.coalesce(parse_number(base) < 0, F.lit(False)) | F.coalesce(parse_number(total) < 0, F.lit(False))


def check_negative_costs(encounters: DataFrame) -> DataFrame:
    """Raw encounter rows with a base or total cost below zero, judged before rounding."""
    base, total = F.col("BASE_ENCOUNTER_COST"), F.col("TOTAL_CLAIM_COST")
    return encounters.filter(has_negative_cost(base, total)).select(
        blank_to_null(F.col("Id")).alias("encounter_id"),
        parse_number(base).alias("base_cost"),
        parse_number(total).alias("total_cost"),
    )


def _repeated_integers(keys: DataFrame) -> DataFrame:
    """The rows of `keys` (table_name, key) whose 64-key block holds a null or repeated key.

    Each block is one bitmap in a long, combined map-side. It has a repeat when it counts more
    rows than bits, so consecutive keys cost one shuffled row for every 64 of them.
    """
    block = F.shiftright("key", 6)
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    blocks = keys.groupBy("table_name", block.alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or(bit)).alias("distinct_keys")
    )
    crowded = blocks.filter(F.col("rows") > F.coalesce("distinct_keys", F.lit(0))).select("table_name", "block")
    crowded = bounded_broadcast(crowded, MAX_BROADCAST_BLOCKS).alias("crowded")
    same_table = F.col("keys.table_name") == F.col("crowded.table_name")
    return keys.alias("keys").join(crowded, same_table & block.eqNullSafe(F.col("crowded.block")), "left_semi")


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values that are null or carried by more than one row, per table.

    Integer keys are first checked as bitmaps, and only those near a repeat are counted one by
    one. All others go through one aggregate on (table, key), combined map-side.
    """
    integers, texts = [], []
    for table in LOAD_ORDER:
        key = F.col(PRIMARY_KEYS[table])
        name = F.lit(table).alias("table_name")
        if isinstance(tables[table].schema[PRIMARY_KEYS[table]].dataType, IntegralType):
            integers.append(tables[table].select(name, key.cast("long").alias("key")))
        else:
            texts.append(tables[table].select(name, key.cast("string").alias("key_value")))
    if integers:
        suspects = _repeated_integers(_union(integers))
        texts.append(suspects.select("table_name", F.col("key").cast("string").alias("key_value")))
    counted = _union(texts).groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null references naming no parent row: (table, column, value, child rows).

    Each table is scanned once, and its own key and references exploded into (parent, value) rows.
    One aggregate, combined map-side, counts the parent's rows and those of each reference to it, so
    every value is shuffled once and none is joined.
    Values compare as text, which is exact for both the text and the integer keys.
    """
    references: dict[str, list[tuple[str, str]]] = {}
    entries: dict[str, list[Column]] = {}

    def add(table: str, column: str, parent: str, place: int) -> None:
        value = F.col(column).cast("string").alias("value")
        entry = F.struct(F.lit(parent).alias("parent"), F.lit(place).alias("place"), value)
        entries.setdefault(table, []).append(entry)

    for child, column, parent, key in FOREIGN_KEYS:
        if parent not in references:
            add(parent, key, parent, -1)
        known = references.setdefault(parent, [])
        add(child, column, parent, len(known))
        known.append((child, column))
    keys = _union([tables[name].select(F.explode(F.array(*found)).alias("_key")).select("_key.*") for name, found in entries.items()])
    places = range(max(map(len, references.values())))
    counted = keys.filter(F.col("value").isNotNull()).groupBy("parent", "value").agg(
        F.count_if(F.col("place") == -1).alias("parent_rows"),
        *[F.count_if(F.col("place") == place).alias(f"rows_{place}") for place in places],
    )
    rows = [
        F.struct(F.lit(parent).alias("of"), F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.col(f"rows_{place}").alias("row_count"))
        for parent, known in references.items()
        for place, (child, column) in enumerate(known)
    ]
    orphans = counted.filter("parent_rows = 0").select("parent", "value", F.explode(F.array(*rows)).alias("_ref"))
    return orphans.filter("parent = _ref.of AND _ref.row_count > 0").select("_ref.table_name", "_ref.column_name", "value", "_ref.row_count")


def patients_with_source(patients: DataFrame, *more: str) -> DataFrame:
    """dim_patients beside the birth date as written, and any further columns of the extract."""
    return patients.select(*dim_patients_columns(), F.col("BIRTHDATE").alias("source_birth"), *more)


def encounters_with_source(encounters: DataFrame, *more: str) -> DataFrame:
    """fact_encounters beside the costs and times as written, and any further columns of the extract."""
    return encounters.select(
        *fact_encounters_columns(),
        F.col("BASE_ENCOUNTER_COST").alias("source_base"),
        F.col("TOTAL_CLAIM_COST").alias("source_total"),
        F.col("START").alias("source_start"),
        F.col("STOP").alias("source_stop"),
        *more,
    )


def _unusable(source: str, parse) -> Column:
    return present(F.col(source)) & parse(F.col(source)).isNull()


# Values beyond text lengths that the typed warehouse can't hold: (column, rule, extract column, parser).
SOURCE_RULES = {
    "dim_patients": [("birth_date", "bad_date", "source_birth", iso_date)],
    "fact_encounters": [
        ("base_cost", "bad_number", "source_base", to_money),
        ("total_cost", "bad_number", "source_total", to_money),
        ("start_date_id", "bad_date", "source_start", leading_iso_date),
        ("stop_date_id", "bad_date", "source_stop", leading_iso_date),
    ],
}


def type_faults(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for everything the typed warehouse would reject in a row of `table`.

    Rows of patients and encounters need their source columns, see `patients_with_source` and
    `encounters_with_source`.
    """
    limits = [(column, text_limit(column)) for column in text_columns(table)]
    # SQL text, as building so many expressions call by call takes seconds.
    faults = [(column, "too_long", F.expr(f"length(`{column}`) > {limit}")) for column, limit in limits if limit is not None]
    return faults + [(column, rule, _unusable(source, parse)) for column, rule, source, parse in SOURCE_RULES.get(table, [])]


def _count_faults(table: str, rows: DataFrame) -> DataFrame:
    """Every fault of `table` with its number of rows, where above 0; one pass over the rows."""
    faults = type_faults(table)
    if not faults:
        return rows.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, violations long")
    counts = rows.agg(*[F.count_if(condition).alias(f"{column}__{rule}") for column, rule, condition in faults])
    pairs = ", ".join(f"'{column}', '{rule}', `{column}__{rule}`" for column, rule, _ in faults)
    found = counts.selectExpr(f"stack({len(faults)}, {pairs}) AS (column_name, rule, violations)")
    return found.filter("violations > 0").selectExpr(f"'{table}' AS table_name", "column_name", "rule", "violations")


def count_type_faults(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Faults per table, column and rule. Patients and encounters come with their source columns."""
    return _union([_count_faults(table, tables[table]) for table in LOAD_ORDER if text_columns(table)])


def _with_sources(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_patients": patients_with_source(raw["patients"]),
        "fact_encounters": encounters_with_source(raw["encounters"]),
    }


def check_types(raw: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values the typed warehouse would reject: over-long text, unusable costs, malformed dates.

    Patients and encounters are checked from the raw extracts, one pass each, because their
    rules need the raw text beside the warehouse columns. The other tables need only length
    limits and are read from `tables`.
    """
    return count_type_faults({**tables, **_with_sources(raw)})


def quality_report(raw: Mapping[str, DataFrame], tables: Mapping[str, DataFrame], as_of) -> DataFrame:
    """One row per rule: rule, violations, passed. All six rules always run."""
    return report_rules(tables, _with_sources(raw), as_of)


def report_rules(tables: Mapping[str, DataFrame], sources: Mapping[str, DataFrame], as_of) -> DataFrame:
    """The six-rule report, given the same patients and encounters again with their source columns."""
    negative = has_negative_cost(F.col("source_base"), F.col("source_total"))
    rules = [
        ("future_births", check_future_births(tables["dim_patients"], as_of).agg(F.count(F.lit(1)).alias("v"))),
        ("missing_patient_ids", check_missing_patient_ids(tables["dim_patients"]).select(F.col("violations").alias("v"))),
        ("negative_costs", sources["fact_encounters"].agg(F.count_if(negative).alias("v"))),
        ("primary_keys", check_primary_keys(tables).agg(F.sum("row_count").alias("v"))),
        ("foreign_keys", check_foreign_keys(tables).agg(F.sum("row_count").alias("v"))),
        ("types", count_type_faults({**tables, **sources}).agg(F.sum("violations").alias("v"))),
    ]
    parts = [
        df.select(
            F.lit(name).alias("rule"),
            F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
        )
        for name, df in rules
    ]
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def enforce_gate(report: DataFrame) -> list:
    """Collect the six-row report and raise QualityGateError when any rule failed."""
    rows = [r.asDict() for r in report.collect()]
    if not all(r["passed"] for r in rows):
        raise QualityGateError(rows)
    return rows
