import pytest

from tabulon.operators import metrics


def _pairs(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    return spark.createDataFrame(rows, "label int, prediction int")


def test_binary_f1_of_positive_class(spark):
    r = metrics.binary_metrics(_pairs(spark)).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (5, 1, 2, 2)
    assert r["f1"] == pytest.approx(0.571429, abs=1e-6)
    assert r["accuracy"] == pytest.approx(0.7)


def test_classification_report_known_answers(spark):
    got = {r["class"]: r for r in metrics.classification_report(_pairs(spark)).collect()}
    assert got["0"]["f1"] == pytest.approx(0.769231, abs=1e-6)
    assert got["weighted avg"]["f1"] == pytest.approx(0.690110, abs=1e-6)
    assert got["accuracy"]["precision"] is None and got["accuracy"]["support"] == 10


def test_confusion_matrix_includes_unseen_pairs(spark):
    df = spark.createDataFrame([(0, 0), (1, 2), (2, 2)], "label int, prediction int")
    cm = {(r["label"], r["prediction"]): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert len(cm) == 9 and cm[(0, 2)] == 0 and sum(cm.values()) == 3


def test_zero_division_reports_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    r = metrics.binary_metrics(df).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "actual double, predicted double")
    r = metrics.regression_metrics(df).first()
    assert r["mae"] == pytest.approx(2 / 3)
    assert r["mse"] == pytest.approx(2 / 3)
    assert r["r2"] == pytest.approx(1 - (2 / 3) / (8 / 3))


def test_binary_report_equals_the_report_of_the_rows(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 0)] * 3 + [(1, 1)] * 7
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = metrics.binary_report(metrics.binary_metrics(df)).collect()
    expected = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert [r["class"] for r in got] == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    for r in got:
        assert r["support"] == expected[r["class"]]["support"]
        assert r[1:4] == pytest.approx(expected[r["class"]][1:4])
    empty = metrics.binary_report(metrics.binary_metrics(df.limit(0))).collect()
    assert [r["f1"] for r in empty] == [0.0] * 5


def test_numbered_matrix_holds_absent_classes(spark):
    df = spark.createDataFrame([(0, 2), (0, 2), (1, 1)], "label int, prediction int")
    got = {(r["label"], r["prediction"]): r["count"] for r in metrics.numbered_confusion_matrix(df, 4).collect()}
    assert len(got) == 16 and got[0, 2] == 2 and got[1, 1] == 1 and sum(got.values()) == 3
