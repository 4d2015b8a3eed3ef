"""The warehouse model as data: table schemas, text limits, keys and load order.

Everything that must agree across the builders, the quality rules, the sinks and the
loaders is declared here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_patients": T.StructType(
        [
            T.StructField("patient_id", S),
            T.StructField("first_name", S),
            T.StructField("last_name", S),
            T.StructField("gender", S),
            T.StructField("race", S),
            T.StructField("ethnicity", S),
            T.StructField("marital_status", S),
            T.StructField("birth_date", T.DateType()),
            T.StructField("city", S),
            T.StructField("state", S),
            T.StructField("zip", S),
            T.StructField("risk_score", T.DoubleType()),
        ]
    ),
    "dim_providers": T.StructType(
        [
            T.StructField("provider_id", S),
            T.StructField("name", S),
            T.StructField("specialty", S),
            T.StructField("organization_id", S),
            T.StructField("city", S),
            T.StructField("state", S),
        ]
    ),
    "dim_clinical_codes": T.StructType(
        [
            T.StructField("code", S),
            T.StructField("description", S),
            T.StructField("code_type", S),
        ]
    ),
    "dim_date": T.StructType(
        [
            T.StructField("date_id", T.IntegerType()),
            T.StructField("full_date", T.DateType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("quarter", T.IntegerType()),
            T.StructField("is_weekend", T.BooleanType()),
        ]
    ),
    "fact_encounters": T.StructType(
        [
            T.StructField("encounter_id", S),
            T.StructField("patient_id", S),
            T.StructField("provider_id", S),
            T.StructField("start_date_id", T.IntegerType()),
            T.StructField("stop_date_id", T.IntegerType()),
            T.StructField("encounter_class", S),
            T.StructField("base_cost", T.DecimalType(10, 2)),
            T.StructField("total_cost", T.DecimalType(10, 2)),
            T.StructField("reason_code", S),
        ]
    ),
    "fact_conditions": T.StructType(
        [
            T.StructField("condition_id", T.LongType()),
            T.StructField("patient_id", S),
            T.StructField("encounter_id", S),
            T.StructField("start_date_id", T.IntegerType()),
            T.StructField("condition_code", S),
        ]
    ),
    "fact_observations": T.StructType(
        [
            T.StructField("observation_id", T.LongType()),
            T.StructField("patient_id", S),
            T.StructField("encounter_id", S),
            T.StructField("date_id", T.IntegerType()),
            T.StructField("observation_code", S),
            T.StructField("numeric_value", T.DoubleType()),
            T.StructField("text_value", S),
            T.StructField("units", S),
        ]
    ),
}

# Dimensions before facts, and facts after the tables they reference.
LOAD_ORDER: tuple[str, ...] = (
    "dim_patients",
    "dim_providers",
    "dim_clinical_codes",
    "dim_date",
    "fact_encounters",
    "fact_conditions",
    "fact_observations",
)

PRIMARY_KEYS: dict[str, str] = {
    "dim_patients": "patient_id",
    "dim_providers": "provider_id",
    "dim_clinical_codes": "code",
    "dim_date": "date_id",
    "fact_encounters": "encounter_id",
    "fact_conditions": "condition_id",
    "fact_observations": "observation_id",
}

# (child table, child column, parent table, parent column): the twelve references.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("fact_encounters", "patient_id", "dim_patients", "patient_id"),
    ("fact_encounters", "provider_id", "dim_providers", "provider_id"),
    ("fact_encounters", "start_date_id", "dim_date", "date_id"),
    ("fact_encounters", "stop_date_id", "dim_date", "date_id"),
    ("fact_conditions", "patient_id", "dim_patients", "patient_id"),
    ("fact_conditions", "encounter_id", "fact_encounters", "encounter_id"),
    ("fact_conditions", "start_date_id", "dim_date", "date_id"),
    ("fact_conditions", "condition_code", "dim_clinical_codes", "code"),
    ("fact_observations", "patient_id", "dim_patients", "patient_id"),
    ("fact_observations", "encounter_id", "fact_encounters", "encounter_id"),
    ("fact_observations", "date_id", "dim_date", "date_id"),
    ("fact_observations", "observation_code", "dim_clinical_codes", "code"),
)

# Character limits of the warehouse text columns; None means unbounded.
DEFAULT_TEXT_LIMIT = 255
TEXT_LIMIT_OVERRIDES: dict[str, int | None] = {
    "gender": 50,
    "marital_status": 50,
    "zip": 50,
    "units": 50,
    "code_type": 50,
    "race": 100,
    "ethnicity": 100,
    "encounter_class": 100,
    "description": None,
}


def text_limit(column: str) -> int | None:
    """Maximum length in characters of a warehouse text column, or None when unbounded."""
    return TEXT_LIMIT_OVERRIDES.get(column, DEFAULT_TEXT_LIMIT)


def text_columns(table: str) -> list[str]:
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]


# Header names each raw extract must carry; extra columns are allowed and ignored.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("Id", "FIRST", "LAST", "GENDER", "RACE", "ETHNICITY", "MARITAL", "BIRTHDATE", "CITY", "STATE", "ZIP"),
    "providers": ("Id", "NAME", "SPECIALITY", "ORGANIZATION", "CITY", "STATE"),
    "encounters": (
        "Id",
        "PATIENT",
        "PROVIDER",
        "START",
        "STOP",
        "ENCOUNTERCLASS",
        "BASE_ENCOUNTER_COST",
        "TOTAL_CLAIM_COST",
        "REASONCODE",
    ),
    "conditions": ("PATIENT", "ENCOUNTER", "START", "CODE", "DESCRIPTION"),
    "observations": ("PATIENT", "ENCOUNTER", "DATE", "CODE", "DESCRIPTION", "VALUE", "UNITS", "TYPE"),
}

EXTRACTS: tuple[str, ...] = tuple(REQUIRED_COLUMNS)

# The registry view for SQL and dashboard clients, over the published warehouse.
REGISTRY_VIEW = "vw_diabetes_registry"
# Views of single runs over raw extracts, in the database global_temp for all sessions of an application.
EXTRACT_REGISTRY_VIEW = "vw_extract_diabetes_registry"
SCORED_REGISTRY_VIEW = "vw_scored_diabetes_registry"
