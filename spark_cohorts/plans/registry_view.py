"""The diabetes registry as a lasting catalog view over the published warehouse.

The view belongs to the session catalog, so every session of the cluster reads it under one name, and
with a metastore other applications do, too. It names the files of one published version. Replacing it
after a publish moves readers to the next version in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_cohorts.functions.codes import DIABETES_CODES, DIABETES_PATTERN
from spark_cohorts.operators.cohorts import diabetes_registry
from spark_cohorts.operators.registry_reports import registry_changes
from spark_cohorts.schemas import REGISTRY_VIEW
from spark_cohorts.sources.versions import current_version, earlier_version, read_version, table_paths

TABLES = ("dim_patients", "fact_conditions", "dim_clinical_codes")

REGISTRY_SQL = """
CREATE OR REPLACE VIEW {view} AS
WITH diagnoses AS (
  SELECT DISTINCT f.patient_id, c.description AS diagnosis, f.start_date_id
  FROM ({fact_conditions}) f
  JOIN ({dim_clinical_codes}) c ON f.condition_code = c.code
  WHERE contains(lower(c.description), '{pattern}') OR c.code IN ({codes})
)
SELECT DISTINCT p.patient_id, p.first_name, p.last_name, p.gender,
  CAST(({today} - (year(p.birth_date) * 10000 + month(p.birth_date) * 100 + day(p.birth_date))) DIV 10000 AS INT) AS age,
  p.city, p.state, p.risk_score, d.diagnosis, d.start_date_id
FROM diagnoses d JOIN ({dim_patients}) p ON d.patient_id = p.patient_id
"""


def _files(spark: SparkSession, paths: list[str]) -> str:
    """SQL that reads all given folders, named so that sessions with other defaults find them."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in paths]
    names = [folder.getFileSystem(conf).makeQualified(folder).toString().replace("`", "``") for folder in folders]
    return " UNION ALL ".join(f"SELECT * FROM parquet.`{name}`" for name in names)


def publish_registry_view(spark: SparkSession, publish_dir: str, as_of=None, view: str = REGISTRY_VIEW) -> str:
    """Point the registry view at the current published version and return its name.

    Ages are as of `as_of`, or of the day on which the view is read.
    """
    version = current_version(spark, publish_dir)
    missing = [name for name in TABLES if name not in version.tables]
    if missing:
        raise ValueError(f"not published yet: {missing}")
    day = "current_date()" if as_of is None else f"DATE'{as_of}'"
    spark.sql(
        REGISTRY_SQL.format(
            view=view,
            pattern=DIABETES_PATTERN,
            codes=", ".join(f"'{code}'" for code in DIABETES_CODES),
            today=f"(year({day}) * 10000 + month({day}) * 100 + day({day}))",
            **{name: _files(spark, table_paths(publish_dir, version, name)) for name in TABLES},
        )
    )
    return view


def changes_since(spark: SparkSession, publish_dir: str, number: int, as_of=None) -> DataFrame:
    """What changed in the registry between the published version `number` and the current one, per patient."""
    versions = earlier_version(spark, publish_dir, number), current_version(spark, publish_dir)
    return registry_changes(
        *[diabetes_registry(*[read_version(spark, publish_dir, version, name) for name in TABLES], as_of) for version in versions]
    )
