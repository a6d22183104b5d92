"""Physical-plan checks: native jobs stay in the JVM, scans read only needed columns,
and ranking within large groups never funnels rows through one partition."""

import contextlib
import io

import pytest

from tabulon.plans import images, patients, people, scores, trials, weather

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


NATIVE = [
    people.people_enriched, people.people_summary_metrics, people.people_numeric_stats, people.age_histogram,
    people.amount_percentiles, people.band_color_crosstab, people.amount_by_band, people.age_amount_correlation,
    people.amount_outliers_iqr, people.amount_outliers_zscore, people.top_cities, scores.score_softmax,
    scores.score_confusion_matrix, scores.score_classification_report, images.image_grid, images.images_quarantine,
    trials.trial_scores, trials.best_trials, weather.forecast_metrics, patients.patients_sentinel_counts,
]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_have_no_python_stage(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(people.amount_by_color(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<amount:double,color:string>" in text
    text = plan(scores.score_error_rate(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<score_id:bigint,model:string,label:int,logits:array<double>>" in text


def test_filters_reach_the_scan(spark, data_root):
    text = plan(weather.forecast_metrics(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(predicted)" in text or "IsNotNull(predicted)" in text.split("PushedFilters")[1]


def test_ranking_per_model_avoids_single_partition(spark, data_root):
    text = plan(scores.score_misclassified(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in text


def test_top_k_is_planned_as_a_bounded_sort(spark, data_root):
    text = plan(people.top_cities(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in text
