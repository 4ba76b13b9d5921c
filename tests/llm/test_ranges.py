from pyspark.sql.functions import col, spark_partition_id

from tabsift.llm import ranges


def assign_range_partitions(df, sort_columns, target_weight):
    partitioned = ranges.range_partition_by_weight(
        df, sort_columns, col("weight"), target_weight
    )
    return partitioned.withColumn("range", spark_partition_id()).toPandas()


def test_partitions_are_balanced_when_weights_are_skewed(spark):
    df = spark.range(1_000).selectExpr(
        "999 - id AS key", "IF(id < 100, 91, 1) AS weight"
    )
    result = assign_range_partitions(df, ["key"], 2_000)
    weights = result.groupby("range").weight.sum()
    assert list(result.key) == list(range(1_000))
    assert len(weights) == 5 and weights.between(1_900, 2_100).all()


def test_hot_key_is_split_by_secondary_sort_columns(spark):
    df = spark.range(0, 600, 1, 6).selectExpr(
        "7 AS key", "spark_partition_id() AS origin", "1 AS weight"
    )
    assert (
        assign_range_partitions(df, ["key", "origin"], 100)
        .groupby("range")
        .size()
        .max()
        <= 200
    )


def test_caps_partition_count_and_handles_edge_case_keys(frame, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    keys = [None, "", '"${quoted}"', "a\nb", "z", "é"]
    df = frame(
        "key string, weight int", list(zip(keys, [50, 10, 10, 10, 10, 10]))[::-1]
    )
    result = assign_range_partitions(df, ["key"], 1)
    assert result.key.isna()[0] and list(result.key[1:]) == keys[1:]
    assert list(result.range) == [0, 1, 1, 2, 2, 2]
    assert assign_range_partitions(df.limit(0), ["key"], 1).empty
