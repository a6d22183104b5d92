from tabulon.session import training_layout


def test_training_layout_bounds_partitions(spark):
    df = spark.range(1000).repartition(40)
    assert training_layout(df).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert training_layout(df).count() == 1000
