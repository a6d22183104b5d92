"""Models must fit whatever their input table holds now."""

from pyspark.sql import functions as F

from tabulon.__main__ import main
from tabulon.plans.digits import digits_rbf_svm
from tabulon.sources.tables import read_table, table_state


def test_digit_report_with_classes_absent_from_training(spark, data_root, tmp_path):
    images = read_table(spark, f"{data_root}/sf0.01", "images").where("collection = 'digits'")
    kept = images.where("label not in (0, 7)").union(images.where("label = 7").orderBy(F.desc("image_id")).limit(3))
    kept.coalesce(1).write.parquet(f"{tmp_path}/images.parquet")
    report = {r["class"]: r for r in digits_rbf_svm(spark, str(tmp_path)).collect()}
    assert set(report) == {*map(str, range(10)), "accuracy", "macro avg", "weighted avg"}
    assert report["0"].support == 0 and report["accuracy"].f1 > 0.8


def test_replaced_table_is_noticed(spark, tmp_path):
    for value in (1, 2):
        spark.range(5).select((F.col("id") * value).alias("x")).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/t.parquet")
        if value == 1:
            before = table_state(spark, str(tmp_path), "t")
    assert before and table_state(spark, str(tmp_path), "t") != before


def test_master_follows_the_job_on_the_command_line(spark, data_root, tmp_path):
    main(["generate-people", "--vocabulary", f"{data_root}/sf0.001", "--rows", "20", "--out", f"{tmp_path}/people", "--master", "local[2]"])
    assert spark.read.option("header", True).csv(f"{tmp_path}/people").count() == 20
