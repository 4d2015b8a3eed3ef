"""Reference SQL for the jobs, written for DuckDB over the raw extracts as tables.

Each constant states in plain SQL what the job of the same name returns, with the run date
2024-06-30 and label seed 42. The raw extracts are expected as tables or views named
patients, providers, encounters, conditions and observations. Input order is the scan
order of a single-file table (`row_number() OVER ()`). The tests run these statements and
compare them with the Spark jobs.
"""

from __future__ import annotations

# Shared building blocks: the warehouse tables as common table expressions.

DIM_PATIENTS = r"""
dim_patients AS (
  SELECT nullif("Id", '') AS patient_id,
         nullif("FIRST", '') AS first_name,
         nullif("LAST", '') AS last_name,
         nullif("GENDER", '') AS gender,
         nullif("RACE", '') AS race,
         nullif("ETHNICITY", '') AS ethnicity,
         coalesce(nullif("MARITAL", ''), 'Unknown') AS marital_status,
         CASE WHEN regexp_full_match("BIRTHDATE", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST("BIRTHDATE" AS DATE) END AS birth_date,
         nullif("CITY", '') AS city,
         nullif("STATE", '') AS state,
         regexp_replace(nullif("ZIP", ''), '\.0$', '') AS zip,
         CAST(NULL AS DOUBLE) AS risk_score
  FROM patients
)"""

DIM_PROVIDERS = r"""
dim_providers AS (
  SELECT nullif("Id", '') AS provider_id,
         nullif("NAME", '') AS name,
         nullif("SPECIALITY", '') AS specialty,
         nullif("ORGANIZATION", '') AS organization_id,
         nullif("CITY", '') AS city,
         nullif("STATE", '') AS state
  FROM providers
)"""

DIM_CLINICAL_CODES = r"""
code_rows AS (
  SELECT nullif("CODE", '') AS code, nullif("DESCRIPTION", '') AS description, 0 AS source,
         row_number() OVER () AS pos
  FROM conditions
  UNION ALL
  SELECT nullif("CODE", ''), nullif("DESCRIPTION", ''), 1, row_number() OVER ()
  FROM observations
),
dim_clinical_codes AS (
  SELECT code, description, CASE WHEN source = 0 THEN 'SNOMED-CT' ELSE 'LOINC' END AS code_type
  FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY source, pos) AS rk
    FROM code_rows WHERE code IS NOT NULL
  ) ranked
  WHERE rk = 1
)"""

# A date written YYYY-MM-DD, alone or followed by T and a time.
_LEADING_DATE = (
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?'"
)
_NUMBER = r"'[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'"

FACT_ENCOUNTERS = rf"""
fact_encounters AS (
  SELECT nullif("Id", '') AS encounter_id,
         nullif("PATIENT", '') AS patient_id,
         nullif("PROVIDER", '') AS provider_id,
         coalesce(CAST(strftime(CASE WHEN regexp_full_match("START", {_LEADING_DATE})
                       THEN TRY_CAST(substr("START", 1, 10) AS DATE) END, '%Y%m%d') AS INTEGER), 19000101)
           AS start_date_id,
         coalesce(CAST(strftime(CASE WHEN regexp_full_match("STOP", {_LEADING_DATE})
                       THEN TRY_CAST(substr("STOP", 1, 10) AS DATE) END, '%Y%m%d') AS INTEGER), 19000101)
           AS stop_date_id,
         nullif("ENCOUNTERCLASS", '') AS encounter_class,
         CASE WHEN regexp_full_match("BASE_ENCOUNTER_COST", {_NUMBER})
              THEN TRY_CAST("BASE_ENCOUNTER_COST" AS DECIMAL(10,2)) END AS base_cost,
         CASE WHEN regexp_full_match("TOTAL_CLAIM_COST", {_NUMBER})
              THEN TRY_CAST("TOTAL_CLAIM_COST" AS DECIMAL(10,2)) END AS total_cost,
         nullif("REASONCODE", '') AS reason_code
  FROM encounters
)"""

FACT_CONDITIONS = rf"""
fact_conditions AS (
  SELECT CAST(row_number() OVER () AS BIGINT) AS condition_id,
         nullif("PATIENT", '') AS patient_id,
         nullif("ENCOUNTER", '') AS encounter_id,
         coalesce(CAST(strftime(CASE WHEN regexp_full_match("START", {_LEADING_DATE})
                       THEN TRY_CAST(substr("START", 1, 10) AS DATE) END, '%Y%m%d') AS INTEGER), 19000101)
           AS start_date_id,
         nullif("CODE", '') AS condition_code
  FROM conditions
)"""

FACT_OBSERVATIONS = rf"""
fact_observations AS (
  SELECT CAST(row_number() OVER () AS BIGINT) AS observation_id,
         nullif("PATIENT", '') AS patient_id,
         nullif("ENCOUNTER", '') AS encounter_id,
         coalesce(CAST(strftime(CASE WHEN regexp_full_match("DATE", {_LEADING_DATE})
                       THEN TRY_CAST(substr("DATE", 1, 10) AS DATE) END, '%Y%m%d') AS INTEGER), 19000101)
           AS date_id,
         nullif("CODE", '') AS observation_code,
         CASE WHEN "TYPE" = 'numeric' AND regexp_full_match("VALUE", {_NUMBER})
              THEN TRY_CAST("VALUE" AS DOUBLE) END AS numeric_value,
         CASE WHEN "TYPE" = 'text' THEN nullif("VALUE", '') END AS text_value,
         nullif("UNITS", '') AS units
  FROM observations
)"""

DIM_DATE = rf"""
fact_days AS (
  SELECT CASE WHEN regexp_full_match("START", {_LEADING_DATE}) THEN TRY_CAST(substr("START", 1, 10) AS DATE) END AS d
  FROM encounters
  UNION ALL
  SELECT CASE WHEN regexp_full_match("STOP", {_LEADING_DATE}) THEN TRY_CAST(substr("STOP", 1, 10) AS DATE) END
  FROM encounters
  UNION ALL
  SELECT CASE WHEN regexp_full_match("START", {_LEADING_DATE}) THEN TRY_CAST(substr("START", 1, 10) AS DATE) END
  FROM conditions
  UNION ALL
  SELECT CASE WHEN regexp_full_match("DATE", {_LEADING_DATE}) THEN TRY_CAST(substr("DATE", 1, 10) AS DATE) END
  FROM observations
),
fact_bounds AS (
  SELECT coalesce(min(d), DATE '2000-01-01') AS lo, coalesce(max(d), DATE '2030-12-31') AS hi FROM fact_days
),
calendar_days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM fact_bounds WHERE lo <= hi
  UNION
  SELECT DATE '1900-01-01'
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(quarter(d) AS INTEGER) AS quarter, isodow(d) >= 6 AS is_weekend
  FROM calendar_days
)"""

ENCOUNTER_DATE_BOUNDS = rf"""
encounter_bounds AS (
  SELECT coalesce(min(CASE WHEN regexp_full_match("START", {_LEADING_DATE})
                           THEN TRY_CAST(substr("START", 1, 10) AS DATE) END), DATE '2000-01-01') AS first_day,
         coalesce(max(CASE WHEN regexp_full_match("STOP", {_LEADING_DATE})
                           THEN TRY_CAST(substr("STOP", 1, 10) AS DATE) END), DATE '2030-12-31') AS last_day
  FROM encounters
)"""

PATIENT_FEATURES = r"""
usage AS (
  SELECT patient_id, sum(total_cost) AS cost, count(encounter_id) AS visits
  FROM fact_encounters WHERE patient_id IS NOT NULL GROUP BY patient_id
),
aged AS (
  SELECT p.patient_id,
         coalesce(CAST(u.cost AS DOUBLE), 0.0) AS total_cost,
         CAST(coalesce(u.visits, 0) AS BIGINT) AS encounter_count,
         date_diff('day', p.birth_date, DATE '2024-06-30') / 365.25 AS age
  FROM dim_patients p LEFT JOIN usage u ON p.patient_id = u.patient_id
),
patient_features AS (
  SELECT patient_id, total_cost, encounter_count, coalesce(age, (SELECT avg(age) FROM aged)) AS age FROM aged
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _cohort(pattern: str, codes: str) -> str:
    code_test = f" OR code IN ({codes})" if codes else ""
    return (
        _with(DIM_PATIENTS, DIM_CLINICAL_CODES, FACT_CONDITIONS)
        + f"""
SELECT DISTINCT p.patient_id, p.first_name, p.last_name, p.gender,
       CAST(trunc((20240630 - CAST(strftime(p.birth_date, '%Y%m%d') AS INTEGER)) / 10000.0) AS INTEGER) AS age,
       p.city, p.state, p.risk_score, q.description AS diagnosis, fc.start_date_id
FROM dim_patients p
JOIN fact_conditions fc ON p.patient_id = fc.patient_id
JOIN (SELECT code, description FROM dim_clinical_codes
      WHERE contains(lower(description), '{pattern}'){code_test}) q ON fc.condition_code = q.code
"""
    )


DIM_PATIENTS_SQL = _with(DIM_PATIENTS) + "SELECT * FROM dim_patients"
DIM_PROVIDERS_SQL = _with(DIM_PROVIDERS) + "SELECT * FROM dim_providers"
DIM_CLINICAL_CODES_SQL = _with(DIM_CLINICAL_CODES) + "SELECT * FROM dim_clinical_codes"
DIM_DATE_SQL = _with(DIM_DATE) + "SELECT * FROM dim_date"
FACT_ENCOUNTERS_SQL = _with(FACT_ENCOUNTERS) + "SELECT * FROM fact_encounters"
FACT_CONDITIONS_SQL = _with(FACT_CONDITIONS) + "SELECT * FROM fact_conditions"
FACT_OBSERVATIONS_SQL = _with(FACT_OBSERVATIONS) + "SELECT * FROM fact_observations"
ENCOUNTER_DATE_BOUNDS_SQL = _with(ENCOUNTER_DATE_BOUNDS) + "SELECT * FROM encounter_bounds"
ENCOUNTER_CALENDAR_SQL = (
    _with(ENCOUNTER_DATE_BOUNDS)
    + """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d
      FROM encounter_bounds WHERE first_day <= last_day) days
"""
)

DIABETES_REGISTRY_SQL = _cohort("diabetes", "'44054006', 'E08', 'E09', 'E10', 'E11', 'E13'")
ASTHMA_COHORT_SQL = _cohort("asthma", "'E11.9'")

PATIENT_DIAGNOSES_SQL = (
    _with(DIM_PATIENTS, DIM_CLINICAL_CODES, FACT_CONDITIONS)
    + """
SELECT fc.patient_id, fc.condition_id, fc.condition_code, c.description AS diagnosis, c.code_type, fc.start_date_id
FROM fact_conditions fc
JOIN dim_clinical_codes c ON fc.condition_code = c.code
JOIN dim_patients p ON fc.patient_id = p.patient_id
"""
)

CHECK_FUTURE_BIRTHS_SQL = (
    _with(DIM_PATIENTS) + "SELECT patient_id, birth_date FROM dim_patients WHERE birth_date > DATE '2024-06-30'"
)

CHECK_MISSING_PATIENT_IDS_SQL = (
    _with(DIM_PATIENTS)
    + "SELECT 'dim_patients' AS table_name, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM dim_patients"
)

CHECK_NEGATIVE_COSTS_SQL = f"""
SELECT encounter_id, base_cost, total_cost FROM (
  SELECT nullif("Id", '') AS encounter_id,
         CASE WHEN regexp_full_match("BASE_ENCOUNTER_COST", {_NUMBER})
              THEN TRY_CAST("BASE_ENCOUNTER_COST" AS DOUBLE) END AS base_cost,
         CASE WHEN regexp_full_match("TOTAL_CLAIM_COST", {_NUMBER})
              THEN TRY_CAST("TOTAL_CLAIM_COST" AS DOUBLE) END AS total_cost
  FROM encounters
) costs
WHERE base_cost < 0 OR total_cost < 0
"""

_ALL_TABLES = (DIM_PATIENTS, DIM_PROVIDERS, DIM_CLINICAL_CODES, DIM_DATE, FACT_ENCOUNTERS, FACT_CONDITIONS, FACT_OBSERVATIONS)

PRIMARY_KEY_VIOLATIONS = r"""
pk_violations AS (
  SELECT 'dim_patients' AS table_name, patient_id AS key_value, count(*) AS row_count FROM dim_patients
  GROUP BY patient_id HAVING patient_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'dim_providers', provider_id, count(*) FROM dim_providers
  GROUP BY provider_id HAVING provider_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'dim_clinical_codes', code, count(*) FROM dim_clinical_codes
  GROUP BY code HAVING code IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'dim_date', CAST(date_id AS VARCHAR), count(*) FROM dim_date
  GROUP BY date_id HAVING date_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'fact_encounters', encounter_id, count(*) FROM fact_encounters
  GROUP BY encounter_id HAVING encounter_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'fact_conditions', CAST(condition_id AS VARCHAR), count(*) FROM fact_conditions
  GROUP BY condition_id HAVING condition_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'fact_observations', CAST(observation_id AS VARCHAR), count(*) FROM fact_observations
  GROUP BY observation_id HAVING observation_id IS NULL OR count(*) > 1
)"""

FOREIGN_KEY_VIOLATIONS = r"""
fk_violations AS (
  SELECT 'fact_encounters' AS table_name, 'patient_id' AS column_name, patient_id AS value, count(*) AS row_count
  FROM fact_encounters c WHERE patient_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_patients p WHERE p.patient_id = c.patient_id) GROUP BY patient_id
  UNION ALL
  SELECT 'fact_encounters', 'provider_id', provider_id, count(*)
  FROM fact_encounters c WHERE provider_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_providers p WHERE p.provider_id = c.provider_id) GROUP BY provider_id
  UNION ALL
  SELECT 'fact_encounters', 'start_date_id', CAST(start_date_id AS VARCHAR), count(*)
  FROM fact_encounters c WHERE start_date_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = c.start_date_id) GROUP BY start_date_id
  UNION ALL
  SELECT 'fact_encounters', 'stop_date_id', CAST(stop_date_id AS VARCHAR), count(*)
  FROM fact_encounters c WHERE stop_date_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = c.stop_date_id) GROUP BY stop_date_id
  UNION ALL
  SELECT 'fact_conditions', 'patient_id', patient_id, count(*)
  FROM fact_conditions c WHERE patient_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_patients p WHERE p.patient_id = c.patient_id) GROUP BY patient_id
  UNION ALL
  SELECT 'fact_conditions', 'encounter_id', encounter_id, count(*)
  FROM fact_conditions c WHERE encounter_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM fact_encounters e WHERE e.encounter_id = c.encounter_id) GROUP BY encounter_id
  UNION ALL
  SELECT 'fact_conditions', 'start_date_id', CAST(start_date_id AS VARCHAR), count(*)
  FROM fact_conditions c WHERE start_date_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = c.start_date_id) GROUP BY start_date_id
  UNION ALL
  SELECT 'fact_conditions', 'condition_code', condition_code, count(*)
  FROM fact_conditions c WHERE condition_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_clinical_codes k WHERE k.code = c.condition_code) GROUP BY condition_code
  UNION ALL
  SELECT 'fact_observations', 'patient_id', patient_id, count(*)
  FROM fact_observations c WHERE patient_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_patients p WHERE p.patient_id = c.patient_id) GROUP BY patient_id
  UNION ALL
  SELECT 'fact_observations', 'encounter_id', encounter_id, count(*)
  FROM fact_observations c WHERE encounter_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM fact_encounters e WHERE e.encounter_id = c.encounter_id) GROUP BY encounter_id
  UNION ALL
  SELECT 'fact_observations', 'date_id', CAST(date_id AS VARCHAR), count(*)
  FROM fact_observations c WHERE date_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = c.date_id) GROUP BY date_id
  UNION ALL
  SELECT 'fact_observations', 'observation_code', observation_code, count(*)
  FROM fact_observations c WHERE observation_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_clinical_codes k WHERE k.code = c.observation_code) GROUP BY observation_code
)"""

TYPE_VIOLATIONS = rf"""
type_counts AS (
  SELECT 'dim_patients' AS table_name, column_name, 'too_long' AS rule, violations FROM (
    SELECT count(*) FILTER (WHERE length(patient_id) > 255) AS patient_id,
           count(*) FILTER (WHERE length(first_name) > 255) AS first_name,
           count(*) FILTER (WHERE length(last_name) > 255) AS last_name,
           count(*) FILTER (WHERE length(gender) > 50) AS gender,
           count(*) FILTER (WHERE length(race) > 100) AS race,
           count(*) FILTER (WHERE length(ethnicity) > 100) AS ethnicity,
           count(*) FILTER (WHERE length(marital_status) > 50) AS marital_status,
           count(*) FILTER (WHERE length(city) > 255) AS city,
           count(*) FILTER (WHERE length(state) > 255) AS state,
           count(*) FILTER (WHERE length(zip) > 50) AS zip
    FROM dim_patients
  ) UNPIVOT (violations FOR column_name IN (patient_id, first_name, last_name, gender, race, ethnicity,
                                           marital_status, city, state, zip)) u
  UNION ALL
  SELECT 'dim_patients', 'birth_date', 'bad_date',
         count(*) FILTER (WHERE nullif("BIRTHDATE", '') IS NOT NULL AND NOT coalesce(
           regexp_full_match("BIRTHDATE", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           AND TRY_CAST("BIRTHDATE" AS DATE) IS NOT NULL, false))
  FROM patients
  UNION ALL
  SELECT 'dim_providers', column_name, 'too_long', violations FROM (
    SELECT count(*) FILTER (WHERE length(provider_id) > 255) AS provider_id,
           count(*) FILTER (WHERE length(name) > 255) AS name,
           count(*) FILTER (WHERE length(specialty) > 255) AS specialty,
           count(*) FILTER (WHERE length(organization_id) > 255) AS organization_id,
           count(*) FILTER (WHERE length(city) > 255) AS city,
           count(*) FILTER (WHERE length(state) > 255) AS state
    FROM dim_providers
  ) UNPIVOT (violations FOR column_name IN (provider_id, name, specialty, organization_id, city, state)) u
  UNION ALL
  SELECT 'dim_clinical_codes', column_name, 'too_long', violations FROM (
    SELECT count(*) FILTER (WHERE length(code) > 255) AS code,
           count(*) FILTER (WHERE length(code_type) > 50) AS code_type
    FROM dim_clinical_codes
  ) UNPIVOT (violations FOR column_name IN (code, code_type)) u
  UNION ALL
  SELECT 'fact_encounters', column_name, 'too_long', violations FROM (
    SELECT count(*) FILTER (WHERE length(encounter_id) > 255) AS encounter_id,
           count(*) FILTER (WHERE length(patient_id) > 255) AS patient_id,
           count(*) FILTER (WHERE length(provider_id) > 255) AS provider_id,
           count(*) FILTER (WHERE length(encounter_class) > 100) AS encounter_class,
           count(*) FILTER (WHERE length(reason_code) > 255) AS reason_code
    FROM fact_encounters
  ) UNPIVOT (violations FOR column_name IN (encounter_id, patient_id, provider_id, encounter_class, reason_code)) u
  UNION ALL
  SELECT 'fact_encounters', 'base_cost', 'bad_number',
         count(*) FILTER (WHERE nullif("BASE_ENCOUNTER_COST", '') IS NOT NULL AND NOT coalesce(
           regexp_full_match("BASE_ENCOUNTER_COST", {_NUMBER})
           AND TRY_CAST("BASE_ENCOUNTER_COST" AS DECIMAL(10,2)) IS NOT NULL, false))
  FROM encounters
  UNION ALL
  SELECT 'fact_encounters', 'total_cost', 'bad_number',
         count(*) FILTER (WHERE nullif("TOTAL_CLAIM_COST", '') IS NOT NULL AND NOT coalesce(
           regexp_full_match("TOTAL_CLAIM_COST", {_NUMBER})
           AND TRY_CAST("TOTAL_CLAIM_COST" AS DECIMAL(10,2)) IS NOT NULL, false))
  FROM encounters
  UNION ALL
  SELECT 'fact_encounters', 'start_date_id', 'bad_date',
         count(*) FILTER (WHERE nullif("START", '') IS NOT NULL AND NOT coalesce(
           regexp_full_match("START", {_LEADING_DATE}) AND TRY_CAST(substr("START", 1, 10) AS DATE) IS NOT NULL, false))
  FROM encounters
  UNION ALL
  SELECT 'fact_encounters', 'stop_date_id', 'bad_date',
         count(*) FILTER (WHERE nullif("STOP", '') IS NOT NULL AND NOT coalesce(
           regexp_full_match("STOP", {_LEADING_DATE}) AND TRY_CAST(substr("STOP", 1, 10) AS DATE) IS NOT NULL, false))
  FROM encounters
  UNION ALL
  SELECT 'fact_conditions', column_name, 'too_long', violations FROM (
    SELECT count(*) FILTER (WHERE length(patient_id) > 255) AS patient_id,
           count(*) FILTER (WHERE length(encounter_id) > 255) AS encounter_id,
           count(*) FILTER (WHERE length(condition_code) > 255) AS condition_code
    FROM fact_conditions
  ) UNPIVOT (violations FOR column_name IN (patient_id, encounter_id, condition_code)) u
  UNION ALL
  SELECT 'fact_observations', column_name, 'too_long', violations FROM (
    SELECT count(*) FILTER (WHERE length(patient_id) > 255) AS patient_id,
           count(*) FILTER (WHERE length(encounter_id) > 255) AS encounter_id,
           count(*) FILTER (WHERE length(observation_code) > 255) AS observation_code,
           count(*) FILTER (WHERE length(text_value) > 255) AS text_value,
           count(*) FILTER (WHERE length(units) > 50) AS units
    FROM fact_observations
  ) UNPIVOT (violations FOR column_name IN (patient_id, encounter_id, observation_code, text_value, units)) u
),
type_violations AS (SELECT * FROM type_counts WHERE violations > 0)"""

CHECK_PRIMARY_KEYS_SQL = _with(*_ALL_TABLES, PRIMARY_KEY_VIOLATIONS) + "SELECT * FROM pk_violations"
CHECK_FOREIGN_KEYS_SQL = _with(*_ALL_TABLES, FOREIGN_KEY_VIOLATIONS) + "SELECT * FROM fk_violations"
CHECK_TYPES_SQL = _with(*_ALL_TABLES, TYPE_VIOLATIONS) + "SELECT * FROM type_violations"

QUALITY_GATE_SQL = (
    _with(*_ALL_TABLES, PRIMARY_KEY_VIOLATIONS, FOREIGN_KEY_VIOLATIONS, TYPE_VIOLATIONS)
    + f"""
, rule_counts AS (
  SELECT 'future_births' AS rule, (SELECT count(*) FROM dim_patients WHERE birth_date > DATE '2024-06-30') AS violations
  UNION ALL SELECT 'missing_patient_ids', (SELECT count(*) FROM dim_patients WHERE patient_id IS NULL)
  UNION ALL SELECT 'negative_costs', (SELECT count(*) FROM ({CHECK_NEGATIVE_COSTS_SQL}) n)
  UNION ALL SELECT 'primary_keys', (SELECT coalesce(sum(row_count), 0) FROM pk_violations)
  UNION ALL SELECT 'foreign_keys', (SELECT coalesce(sum(row_count), 0) FROM fk_violations)
  UNION ALL SELECT 'types', (SELECT coalesce(sum(violations), 0) FROM type_violations)
)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rule_counts
"""
)

MONTHLY_ENCOUNTER_COSTS_SQL = (
    _with(FACT_ENCOUNTERS, DIM_DATE)
    + """
SELECT d.year, d.month, count(*) AS encounters, count(DISTINCT e.patient_id) AS patients,
       sum(e.total_cost) AS total_cost, sum(e.base_cost) AS base_cost
FROM fact_encounters e JOIN dim_date d ON e.start_date_id = d.date_id
GROUP BY d.year, d.month
"""
)

PATIENT_FEATURES_SQL = _with(DIM_PATIENTS, FACT_ENCOUNTERS, PATIENT_FEATURES) + "SELECT * FROM patient_features"

MOCK_RISK_LABEL_SQL = (
    _with(DIM_PATIENTS, FACT_ENCOUNTERS, PATIENT_FEATURES)
    + """
, probs AS (
  SELECT patient_id,
         1.0 / (1.0 + exp(-(0.05 * age + 0.1 * encounter_count + 0.0001 * total_cost + -5.0))) AS risk_prob
  FROM patient_features
)
SELECT patient_id, risk_prob,
       CASE WHEN patient_id IS NULL THEN 0
            WHEN CAST(('0x' || substr(md5('42:' || patient_id), 1, 8)) AS UBIGINT) / 4294967296.0 < risk_prob THEN 1
            ELSE 0 END AS label
FROM probs
"""
)

FEATURE_STANDARDIZATION_SQL = (
    _with(DIM_PATIENTS, FACT_ENCOUNTERS, PATIENT_FEATURES)
    + """
SELECT feature, mean, CASE WHEN std = 0 THEN 1.0 ELSE std END AS std FROM (
  SELECT 'total_cost' AS feature, avg(total_cost) AS mean, stddev_pop(total_cost) AS std FROM patient_features
  UNION ALL SELECT 'encounter_count', avg(encounter_count), stddev_pop(encounter_count) FROM patient_features
  UNION ALL SELECT 'age', avg(age), stddev_pop(age) FROM patient_features
) s
"""
)

VALIDATE_RAW_EXTRACTS_SQL = """
SELECT 'patients' AS extract, count(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns FROM patients
UNION ALL SELECT 'providers', count(*), CAST([] AS VARCHAR[]) FROM providers
UNION ALL SELECT 'encounters', count(*), CAST([] AS VARCHAR[]) FROM encounters
UNION ALL SELECT 'conditions', count(*), CAST([] AS VARCHAR[]) FROM conditions
UNION ALL SELECT 'observations', count(*), CAST([] AS VARCHAR[]) FROM observations
"""

_TABLE_COUNTS = """
table_counts AS (
  SELECT 'dim_patients' AS table_name, count(*) AS row_count FROM dim_patients
  UNION ALL SELECT 'dim_providers', count(*) FROM dim_providers
  UNION ALL SELECT 'dim_clinical_codes', count(*) FROM dim_clinical_codes
  UNION ALL SELECT 'dim_date', count(*) FROM dim_date
  UNION ALL SELECT 'fact_encounters', count(*) FROM fact_encounters
  UNION ALL SELECT 'fact_conditions', count(*) FROM fact_conditions
  UNION ALL SELECT 'fact_observations', count(*) FROM fact_observations
)"""

BUILD_STAR_SCHEMA_SQL = _with(*_ALL_TABLES, _TABLE_COUNTS) + "SELECT table_name, row_count FROM table_counts"
EXPORT_STAGED_CSV_SQL = (
    _with(*_ALL_TABLES, _TABLE_COUNTS) + "SELECT table_name, row_count, true AS round_trip_equal FROM table_counts"
)
RELOAD_WAREHOUSE_SQL = (
    _with(*_ALL_TABLES, _TABLE_COUNTS) + "SELECT table_name, 'loaded' AS status, row_count FROM table_counts"
)

PROVIDER_WORKLOAD_SQL = (
    _with(FACT_ENCOUNTERS, DIM_PROVIDERS)
    + """
, per_provider AS (
  SELECT provider_id, count(*) AS encounters, count(DISTINCT patient_id) AS patients, sum(total_cost) AS total_cost
  FROM fact_encounters GROUP BY provider_id
), providers AS (
  SELECT provider_id, min(name) AS name, min(specialty) AS specialty, min(organization_id) AS organization_id
  FROM dim_providers WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT w.provider_id, p.name, p.specialty, p.organization_id, w.encounters, w.patients, w.total_cost
FROM per_provider w LEFT JOIN providers p ON w.provider_id = p.provider_id
"""
)

REGISTRY_ONSET_BY_YEAR_SQL = f"""
WITH registry AS ({DIABETES_REGISTRY_SQL}),
first_onset AS (
  SELECT patient_id, min(start_date_id) AS first_key FROM registry
  WHERE patient_id IS NOT NULL AND start_date_id <> 19000101 GROUP BY patient_id
)
SELECT CAST(first_key // 10000 AS INTEGER) AS onset_year, count(*) AS new_patients FROM first_onset GROUP BY 1
"""

LATEST_LAB_VALUES_SQL = (
    _with(FACT_OBSERVATIONS)
    + """
SELECT patient_id, observation_code, units, latest_value, latest_date_id, "values" FROM (
  SELECT patient_id, observation_code, units, numeric_value AS latest_value, date_id AS latest_date_id,
         count(*) OVER (PARTITION BY patient_id, observation_code, units) AS "values",
         row_number() OVER (PARTITION BY patient_id, observation_code, units
                            ORDER BY date_id DESC, observation_id DESC) AS rk
  FROM fact_observations WHERE numeric_value IS NOT NULL AND patient_id IS NOT NULL
) ranked WHERE rk = 1
"""
)

RUN_DAILY_REFRESH_SQL = f"""
WITH gate AS ({QUALITY_GATE_SQL}),
failures AS (SELECT sum(violations) > 0 AS failed FROM gate)
SELECT 'extract_transform' AS step, 'succeeded' AS status
UNION ALL SELECT 'train_model', 'succeeded'
UNION ALL SELECT 'score_patients', 'succeeded'
UNION ALL SELECT 'data_quality', CASE WHEN failed THEN 'failed' ELSE 'succeeded' END FROM failures
UNION ALL SELECT 'load', CASE WHEN failed THEN 'skipped' ELSE 'succeeded' END FROM failures
"""

READMISSION_OUTCOMES_SQL = (
    _with(FACT_ENCOUNTERS)
    + """, stays AS (
  SELECT DISTINCT encounter_id, patient_id, start_date_id, stop_date_id
  FROM fact_encounters WHERE encounter_id IS NOT NULL AND encounter_class = 'inpatient'
),
followed AS (
  SELECT s.encounter_id, s.patient_id, s.stop_date_id AS discharge_date_id,
         min(n.start_date_id) AS next_admission_date_id,
         strptime(CAST(s.stop_date_id AS VARCHAR), '%Y%m%d')::DATE AS discharged,
         strptime(CAST(min(n.start_date_id) AS VARCHAR), '%Y%m%d')::DATE AS readmission
  FROM stays s
  LEFT JOIN stays n ON n.patient_id = s.patient_id AND n.encounter_id <> s.encounter_id AND n.start_date_id > s.stop_date_id
  WHERE s.stop_date_id <> 19000101
  GROUP BY s.encounter_id, s.patient_id, s.stop_date_id
)
SELECT encounter_id, patient_id, discharge_date_id, next_admission_date_id,
       CASE WHEN readmission - discharged <= 30 THEN true
            WHEN DATE '2024-06-30' - discharged < 30 THEN NULL ELSE false END AS readmitted
FROM followed
"""
)

REGISTRY_PATIENTS = r"""
registry_codes AS (
  SELECT code FROM dim_clinical_codes
  WHERE contains(lower(description), 'diabetes') OR code IN ('44054006', 'E08', 'E09', 'E10', 'E11', 'E13')
),
registry_patients AS (
  SELECT DISTINCT patient_id FROM fact_conditions
  WHERE condition_code IN (SELECT code FROM registry_codes) AND patient_id IN (SELECT patient_id FROM dim_patients)
)"""

REGISTRY_COMORBIDITIES_SQL = (
    _with(DIM_PATIENTS, DIM_CLINICAL_CODES, FACT_CONDITIONS, REGISTRY_PATIENTS)
    + """, other_patients AS (
  SELECT DISTINCT patient_id FROM dim_patients
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM registry_patients)
),
counts AS (
  SELECT f.condition_code, count(DISTINCT r.patient_id) AS registry_patients, count(DISTINCT o.patient_id) AS other_patients
  FROM fact_conditions f
  LEFT JOIN registry_patients r ON f.patient_id = r.patient_id
  LEFT JOIN other_patients o ON f.patient_id = o.patient_id
  GROUP BY f.condition_code
)
SELECT n.condition_code, c.description AS diagnosis, n.registry_patients, n.other_patients,
       n.registry_patients / (SELECT count(*) FROM registry_patients) AS registry_share,
       n.other_patients / nullif((SELECT count(*) FROM other_patients), 0) AS other_share
FROM counts n JOIN dim_clinical_codes c ON n.condition_code = c.code
WHERE n.registry_patients > 0 AND c.code NOT IN (SELECT code FROM registry_codes)
"""
)

REGISTRY_LAB_CONTROL_SQL = (
    _with(DIM_PATIENTS, DIM_CLINICAL_CODES, FACT_CONDITIONS, FACT_OBSERVATIONS, REGISTRY_PATIENTS)
    + """
SELECT patient_id, numeric_value AS hba1c, date_id FROM (
  SELECT o.*, row_number() OVER (PARTITION BY patient_id
                                 ORDER BY CASE date_id WHEN 19000101 THEN 0 ELSE date_id END DESC, observation_id DESC) AS rk
  FROM fact_observations o JOIN dim_clinical_codes c ON o.observation_code = c.code
  WHERE numeric_value IS NOT NULL AND units = '%' AND patient_id IN (SELECT patient_id FROM registry_patients)
    AND (contains(lower(c.description), 'glycated hemoglobin') OR contains(lower(c.description), 'hemoglobin a1c'))
) latest WHERE rk = 1 AND numeric_value > 7.0
"""
)

# Extracts are single files here, so the row number is the input order.
REGISTRY_COST_COMPARISON_SQL = (
    _with(DIM_PATIENTS, DIM_CLINICAL_CODES, FACT_CONDITIONS, FACT_ENCOUNTERS, REGISTRY_PATIENTS)
    + """, people AS (
  SELECT nullif(Id, '') AS patient_id, arg_min(struct_pack(g := nullif(GENDER, ''), b := nullif(BIRTHDATE, '')), file_row) AS first
  FROM (SELECT *, row_number() OVER () AS file_row FROM patients) WHERE nullif(Id, '') IS NOT NULL GROUP BY ALL
),
typed AS (
  SELECT patient_id, first.g AS gender, TRY_CAST(first.b AS DATE) AS birth_date,
         patient_id IN (SELECT patient_id FROM registry_patients) AS member
  FROM people
),
costs AS (
  SELECT patient_id, sum(total_cost) AS cost
  FROM (SELECT DISTINCT encounter_id, patient_id, total_cost FROM fact_encounters WHERE encounter_id IS NOT NULL) GROUP BY patient_id
),
ranked AS (
  SELECT r.patient_id, c.patient_id AS control_id, CAST(abs(r.birth_date - c.birth_date) AS INTEGER) AS days_apart,
         row_number() OVER (PARTITION BY r.patient_id ORDER BY abs(r.birth_date - c.birth_date), c.birth_date, c.patient_id) AS place
  FROM typed r LEFT JOIN typed c ON NOT c.member AND r.gender = c.gender AND r.birth_date IS NOT NULL AND c.birth_date IS NOT NULL
  WHERE r.member
)
SELECT r.patient_id, control_id, days_apart, coalesce(a.cost, 0) AS patient_cost,
       CASE WHEN control_id IS NOT NULL THEN coalesce(b.cost, 0) END AS control_cost
FROM ranked r LEFT JOIN costs a ON r.patient_id = a.patient_id LEFT JOIN costs b ON r.control_id = b.patient_id
WHERE place = 1
"""
)

_USABLE_DATE = f"""CASE WHEN regexp_full_match(%s, {_LEADING_DATE}) THEN TRY_CAST(substr(%s, 1, 10) AS DATE) END"""


def _bad_date(column: str) -> str:
    return f"nullif({column}, '') IS NOT NULL AND ({_USABLE_DATE % (column, column)}) IS NULL"


def _bad_cost(column: str) -> str:
    return (
        f"nullif({column}, '') IS NOT NULL AND NOT (regexp_full_match({column}, {_NUMBER})"
        f" AND coalesce(TRY_CAST({column} AS DECIMAL(10,2)) IS NOT NULL AND TRY_CAST({column} AS DOUBLE) >= 0, false))"
    )


PUBLISH_CLEAN_WAREHOUSE_SQL = (
    _with(*_ALL_TABLES)
    + f""",
patient_rows AS (
  SELECT nullif("Id", '') AS id, row_number() OVER () AS pos,
         nullif("Id", '') IS NULL OR length("Id") > 255 OR length("FIRST") > 255 OR length("LAST") > 255
         OR length("GENDER") > 50 OR length("RACE") > 100 OR length("ETHNICITY") > 100 OR length("MARITAL") > 50
         OR length("CITY") > 255 OR length("STATE") > 255 OR length(regexp_replace("ZIP", '\\.0$', '')) > 50
         OR length("BIRTHDATE") > 10 OR {_bad_date('"BIRTHDATE"')}
         OR TRY_CAST("BIRTHDATE" AS DATE) > DATE '2024-06-30' AS bad
  FROM patients
),
provider_rows AS (
  SELECT nullif("Id", '') AS id, row_number() OVER () AS pos,
         nullif("Id", '') IS NULL OR length("Id") > 255 OR length("NAME") > 255 OR length("SPECIALITY") > 255
         OR length("ORGANIZATION") > 255 OR length("CITY") > 255 OR length("STATE") > 255 AS bad
  FROM providers
),
encounter_rows AS (
  SELECT nullif("Id", '') AS id, row_number() OVER () AS pos, nullif("PATIENT", '') AS patient, nullif("PROVIDER", '') AS provider,
         nullif("Id", '') IS NULL OR length("Id") > 255 OR length("PATIENT") > 255 OR length("PROVIDER") > 255
         OR length("ENCOUNTERCLASS") > 100 OR length("REASONCODE") > 255
         OR {_bad_cost('"BASE_ENCOUNTER_COST"')} OR {_bad_cost('"TOTAL_CLAIM_COST"')}
         OR {_bad_date('"START"')} OR {_bad_date('"STOP"')} AS bad
  FROM encounters
),
marked_patients AS (
  SELECT *, CASE WHEN coalesce(bad, false) THEN 'invalid'
                 WHEN row_number() OVER (PARTITION BY id, coalesce(bad, false) ORDER BY pos) > 1 THEN 'duplicate' ELSE 'published' END AS outcome
  FROM patient_rows
),
marked_providers AS (
  SELECT *, CASE WHEN coalesce(bad, false) THEN 'invalid'
                 WHEN row_number() OVER (PARTITION BY id, coalesce(bad, false) ORDER BY pos) > 1 THEN 'duplicate' ELSE 'published' END AS outcome
  FROM provider_rows
),
marked_codes AS (SELECT code AS id, CASE WHEN length(code) > 255 THEN 'invalid' ELSE 'published' END AS outcome FROM dim_clinical_codes),
known_patients AS (SELECT id FROM marked_patients WHERE outcome = 'published'),
known_codes AS (SELECT id FROM marked_codes WHERE outcome = 'published'),
marked_encounters AS (
  SELECT *, CASE WHEN coalesce(bad, false) THEN 'invalid'
                 WHEN row_number() OVER (PARTITION BY id, coalesce(bad, false) ORDER BY pos) > 1 THEN 'duplicate'
                 WHEN (patient IS NOT NULL AND patient NOT IN (SELECT id FROM known_patients))
                   OR (provider IS NOT NULL AND provider NOT IN (SELECT id FROM marked_providers WHERE outcome = 'published'))
                 THEN 'orphan' ELSE 'published' END AS outcome
  FROM encounter_rows
),
known_encounters AS (SELECT id FROM marked_encounters WHERE outcome = 'published'),
marked_facts AS (
  SELECT table_name,
         CASE WHEN greatest(length(patient_id), length(encounter_id), length(code), length(text_value)) > 255 OR length(units) > 50 THEN 'invalid'
              WHEN (patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM known_patients))
                OR (encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT id FROM known_encounters))
                OR (code IS NOT NULL AND code NOT IN (SELECT id FROM known_codes))
              THEN 'orphan' ELSE 'published' END AS outcome
  FROM (
    SELECT 'fact_conditions' AS table_name, patient_id, encounter_id, condition_code AS code, NULL AS text_value, NULL AS units FROM fact_conditions
    UNION ALL
    SELECT 'fact_observations', patient_id, encounter_id, observation_code, text_value, units FROM fact_observations
  ) facts
),
outcomes AS (
  SELECT 'dim_patients' AS table_name, outcome FROM marked_patients
  UNION ALL SELECT 'dim_providers', outcome FROM marked_providers
  UNION ALL SELECT 'dim_clinical_codes', outcome FROM marked_codes
  UNION ALL SELECT 'dim_date', 'published' FROM dim_date
  UNION ALL SELECT 'fact_encounters', outcome FROM marked_encounters
  UNION ALL SELECT table_name, outcome FROM marked_facts
)
SELECT table_name, count(*) AS staged_rows, count(*) FILTER (WHERE outcome = 'invalid') AS invalid_rows,
       count(*) FILTER (WHERE outcome = 'duplicate') AS duplicate_rows, count(*) FILTER (WHERE outcome = 'orphan') AS orphan_rows,
       count(*) FILTER (WHERE outcome = 'published') AS published_rows
FROM outcomes GROUP BY table_name
"""
)

# Job name -> the statement stating its result.
QUERIES: dict[str, str] = {
    "validate_raw_extracts": VALIDATE_RAW_EXTRACTS_SQL,
    "build_star_schema": BUILD_STAR_SCHEMA_SQL,
    "export_staged_csv": EXPORT_STAGED_CSV_SQL,
    "reload_warehouse": RELOAD_WAREHOUSE_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "run_daily_refresh": RUN_DAILY_REFRESH_SQL,
    "diabetes_registry": DIABETES_REGISTRY_SQL,
    "diagnosis_cohort": ASTHMA_COHORT_SQL,
    "check_future_births": CHECK_FUTURE_BIRTHS_SQL,
    "check_missing_patient_ids": CHECK_MISSING_PATIENT_IDS_SQL,
    "check_negative_costs": CHECK_NEGATIVE_COSTS_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_types": CHECK_TYPES_SQL,
    "monthly_encounter_costs": MONTHLY_ENCOUNTER_COSTS_SQL,
    "patient_features": PATIENT_FEATURES_SQL,
    "mock_risk_label": MOCK_RISK_LABEL_SQL,
    "feature_standardization": FEATURE_STANDARDIZATION_SQL,
    "stream_encounters_to_fact": FACT_ENCOUNTERS_SQL,
    "stream_diabetes_registry": DIABETES_REGISTRY_SQL,
    "dim_patients": DIM_PATIENTS_SQL,
    "dim_providers": DIM_PROVIDERS_SQL,
    "dim_clinical_codes": DIM_CLINICAL_CODES_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_encounters": FACT_ENCOUNTERS_SQL,
    "fact_conditions": FACT_CONDITIONS_SQL,
    "fact_observations": FACT_OBSERVATIONS_SQL,
    "encounter_date_bounds": ENCOUNTER_DATE_BOUNDS_SQL,
    "encounter_calendar": ENCOUNTER_CALENDAR_SQL,
    "patient_diagnoses": PATIENT_DIAGNOSES_SQL,
    "provider_workload": PROVIDER_WORKLOAD_SQL,
    "registry_onset_by_year": REGISTRY_ONSET_BY_YEAR_SQL,
    "latest_lab_values": LATEST_LAB_VALUES_SQL,
    "readmission_outcomes": READMISSION_OUTCOMES_SQL,
    "registry_comorbidities": REGISTRY_COMORBIDITIES_SQL,
    "registry_lab_control": REGISTRY_LAB_CONTROL_SQL,
    "registry_cost_comparison": REGISTRY_COST_COMPARISON_SQL,
    "publish_clean_warehouse": PUBLISH_CLEAN_WAREHOUSE_SQL,
}
