"""Positions from a distributed sort: 1..N in order, however the rows are partitioned."""

from pyspark.sql import functions as F

from tickframe.operators.correlation import with_position


def test_positions_follow_the_order_across_partitions(spark):
    rows = [(i % 13, f"k{i:05d}", float((i * 7919) % 101)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, key string, v double").repartition(11)
    order = [F.col("v").desc(), F.col("g").asc(), F.col("key").asc()]
    got = [(r.position, r.key) for r in with_position(df, order).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
    assert [k for _, k in got] == [r[1] for r in want]


def test_position_of_empty_input(spark):
    df = spark.createDataFrame([], "key string")
    assert with_position(df, [F.col("key")]).count() == 0
