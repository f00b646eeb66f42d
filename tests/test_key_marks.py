"""Joins with marked keys: the same rows as plain joins, and only rows that may match are moved."""

from pyspark.sql import functions as F

from revlake.operators.key_marks import having, lacking, parted


def test_same_rows_as_plain_joins(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.col("id") % 1000).alias("a"), F.col("id").cast("string").alias("b"))
    keys = spark.range(0, 2000, 3).select(F.col("id").cast("int").alias("a")).union(spark.sql("SELECT CAST(NULL AS INT)"))
    for found, how in ((having(rows, keys, ["a"]), "left_semi"), (lacking(rows, keys, ["a"]), "left_anti")):
        assert found.columns == ["a", "b"]
        assert sorted(found.collect(), key=str) == sorted(rows.join(keys, "a", how).collect(), key=str)


def test_few_rows_without_a_key_are_joined(spark):
    rows, keys = spark.range(50_000), spark.range(0, 50_000, 100)
    listed, others = parted(rows, keys, ["id"])
    assert 500 <= listed.count() <= 600
    assert listed.count() + others.count() == 50_000
    assert listed.join(keys, "id").count() == 500
