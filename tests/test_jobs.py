"""Laws of the model-backed jobs, checked on the smallest input folder."""

import pytest

from tabulon.plans import  people
from tabulon.plans.people import REPORT_TABLES
from tabulon.sources.report import read_report_table
from tabulon.session import fresh_path
from tests.compare import assert_equal_rows


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_report_tables_equal_their_jobs(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    out = fresh_path(spark, "report-test")
    manifest = sorted(people.write_profile_report(spark, root, out).collect())
    assert [r["table_name"] for r in manifest] == REPORT_TABLES
    assert [r["position"] for r in manifest] == list(range(1, 18))
    jobs = [
        people.people_enriched, people.people_summary_metrics, people.people_numeric_stats, people.people_missing_report,
        people.age_band_vs_expected, people.age_histogram, people.amount_histogram, people.amount_percentiles,
        people.color_counts, people.color_vs_expected, people.top_cities, people.band_color_crosstab, people.amount_by_band,
        people.amount_by_color, people.age_amount_correlation, people.amount_outliers_iqr, people.amount_outliers_zscore,
    ]
    for name, job in zip(REPORT_TABLES, jobs, strict=True):
        table, alone = read_report_table(spark, out, name), job(spark, root)
        assert table.dtypes == alone.dtypes, name
        assert_equal_rows(table.collect(), alone.collect())
    again = people.write_profile_report(spark, root, out).collect()
    assert sorted(again) == manifest
