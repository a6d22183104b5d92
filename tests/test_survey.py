import pytest
from pyspark.sql import functions as F
from tabulon.session import fresh_path
from tabulon.sources.report import read_manifest, read_report_table, write_report
from tabulon.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return [read_table(spark, f"{data_root}/{request.param}", t) for t in ("people", "people_later", "vocabulary")]


def _rows(df):
    return sorted(map(str, df.collect()))


def test_unfinished_report_leaves_the_earlier_one_whole(spark):
    path = fresh_path(spark, "report-versions")
    write_report(spark, [("a", spark.range(3)), ("b", spark.range(4))], path)
    broken = spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_report(spark, [("a", spark.range(7)), ("b", broken)], path)
    assert read_report_table(spark, path, "a").count() == 3
    write_report(spark, [("a", spark.range(7))], path)
    assert [r.table_name for r in read_manifest(spark, path).collect()] == ["a"] and read_report_table(spark, path, "a").count() == 7
    with pytest.raises(KeyError):
        read_report_table(spark, path, "b")
