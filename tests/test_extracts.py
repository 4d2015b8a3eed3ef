"""Reading and validating raw extracts."""

import pytest

from spark_cohorts.plans import jobs
from spark_cohorts.sources.extracts import ExtractError
from tests.edge_fixture import write_extracts


def test_report_lists_counts_and_no_missing_columns(spark, tmp_path):
    folder = write_extracts(str(tmp_path / "ok"))
    report = {r.extract: (r.row_count, r.missing_columns) for r in jobs.validate_raw_extracts(spark, folder, fmt="csv").collect()}
    assert report == {
        "patients": (4, []),
        "providers": (1, []),
        "encounters": (4, []),
        "conditions": (7, []),
        "observations": (4, []),
    }


def test_missing_column_fails_validation_and_the_build(spark, tmp_path):
    folder = write_extracts(str(tmp_path / "short"), {"providers": ("SPECIALITY", "SPECIALTY")})
    with pytest.raises(ExtractError, match="SPECIALITY"):
        jobs.validate_raw_extracts(spark, folder, fmt="csv")
    with pytest.raises(ExtractError):
        jobs.build_star_schema(spark, folder, str(tmp_path / "stage"), fmt="csv")


def test_absent_extract_fails_validation(spark, tmp_path):
    folder = write_extracts(str(tmp_path / "absent"))
    (tmp_path / "absent" / "observations.csv").unlink()
    with pytest.raises(ExtractError, match="observations"):
        jobs.validate_raw_extracts(spark, folder, fmt="csv")


def test_extra_columns_and_order_do_not_matter(spark, tmp_path):
    folder = write_extracts(str(tmp_path / "shuffled"))
    src = tmp_path / "shuffled" / "providers.csv"
    header, row = src.read_text().splitlines()
    cols, vals = header.split(","), row.split(",")
    order = list(reversed(range(len(cols))))
    src.write_text(",".join([cols[i] for i in order] + ["NOTE"]) + "\n" + ",".join([vals[i] for i in order] + ["n"]) + "\n")
    rows = jobs.dim_providers(spark, folder, fmt="csv").collect()
    assert [tuple(r) for r in rows] == [("d1", "Eve Egan", "GENERAL PRACTICE", "o1", "Boston", "MA")]
