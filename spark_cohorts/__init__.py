"""spark_cohorts: a clinical star schema, risk model, quality gate and diagnosis cohorts on Spark.

Subpackages:

- `functions`: Column-level rules (dates, money, text, code matching, the label formula).
- `sources`: reading raw extracts, staging, CSV export, publishing and JDBC loading.
- `operators`: DataFrame-to-DataFrame builders for dimensions, facts, cohorts, features,
  quality rules and roll-ups.
- `plans`: end-to-end jobs that read extracts from a folder and return or write results.
- `streaming`: Structured Streaming versions of the fact ingestion and the registry.
"""

__version__ = "0.1.0"
