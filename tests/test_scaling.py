"""Test the skew-handling utilities against the standard joins and window functions they replace."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmill.scaling import joins, scans
from clickmill.scaling.quantiles import exact_percentiles
from tests.support.comparison import assert_same_rows
from tests.support.rows import collect_sorted_rows
from tests.support.thresholds import tiny_thresholds


@pytest.fixture(scope="module", autouse=True)
def as_if_huge(spark):
    with tiny_thresholds(spark):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which about half the rows have key 0 and some have a null key."""
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, None]), n, rng.choice([-7, 0, 0, 0, 3, 900]))
        for n in range(600)
    ]
    return spark.createDataFrame(rows, "key int, n long, value long").cache()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [(0, "hot"), (None, "none"), (9, "unused")], "key int, name string"
    )
    expected = joins.join_null_safe(skewed, lookup, ["key"], how)
    assert_same_rows(joins.lookup_join(skewed, lookup, ["key"], how), expected)


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined = joins.salted_join(
        skewed.filter("key = 0"), skewed.groupBy("key").count(), ["key"]
    )
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_broadcast_requires_lookup_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(
        spark.range(1).select(F.lit("x" * 1_000).alias("text"))
    )
    assert joins.numeric_rows_fit_broadcast(spark.range(1), max_rows=10)
    assert not joins.numeric_rows_fit_broadcast(spark.range(1), max_rows=100)
    assert not joins.numeric_rows_fit_broadcast(
        spark.range(1).select(F.lit("x")), max_rows=1
    )


@pytest.mark.parametrize(("max_hot_keys", "expected"), [(2, [0]), (1, [None, 0, 1, 2])])
def test_hot_keys_are_not_missed_when_limit_is_reached(
    skewed, monkeypatch, max_hot_keys, expected
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    hot_key_candidates = (
        skewed.filter(joins.may_be_hot(skewed, ["key"])).select("key").distinct()
    )
    assert [key for (key,) in collect_sorted_rows(hot_key_candidates)] == expected


parametrize_split_keys = pytest.mark.parametrize("is_cut", ["true", "key = 0", "false"])


@parametrize_split_keys
def test_blockwise_aggregates_match_single_window(skewed, is_cut):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        name: scans.MergeableAggregate(getattr(F, name), F.col("value"))
        for name in ("sum", "min", "max")
    }
    actual = scans.with_preceding_aggregates(
        skewed, ["key"], F.expr(f"if({is_cut}, n div 7, NULL)"), ["n"], **aggregates
    )
    expected_columns = {
        name: agg.aggregate("value").over(preceding_window)
        for name, agg in aggregates.items()
    }
    assert_same_rows(actual, skewed.withColumns(expected_columns))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_blockwise_row_numbers_match_single_window(skewed, keys):
    order_by = [F.desc("value"), "n"]
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    assert_same_rows(
        scans.with_row_number(skewed, "place", order_by, keys),
        skewed.withColumn("place", row_number),
    )


@parametrize_split_keys
def test_runs_are_numbered_across_blocks(skewed, is_cut):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("n")
    is_run_start = ~F.col("value").eqNullSafe(F.lag("value").over(window))
    expected = df.withColumn("run", is_run_start).withColumn(
        "run", F.count_if("run").over(window)
    )
    actual = scans.with_run_number(
        df, "run", ["key"], F.expr(f"if({is_cut}, n div 5, NULL)"), "n", "value"
    )
    assert_same_rows(actual, expected)


def test_blockwise_percentiles_match_percentile_disc(skewed):
    df = skewed.withColumn("value", F.col("value") * F.col("n") / 3)
    percentiles = {"p1": 1, "p25": 25, "p90": 90, "p100": 100}
    builtin_exprs = (
        f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY value) AS {name}"
        for name, p in percentiles.items()
    )
    expected = df.groupBy("key").agg(*map(F.expr, builtin_exprs))
    assert_same_rows(exact_percentiles(df, ["key"], "value", percentiles), expected)


def test_splits_only_hot_key_when_timestamps_are_tied(skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    blocked_df = scans.with_hot_block(
        skewed.withColumn("instant", F.lit(0)), ["key"], ["instant"], "block"
    )
    block_sizes = collect_sorted_rows(
        blocked_df.dropna(subset="block").groupBy("key", "block").count(),
        "key",
        "count",
    )
    assert {key for key, _ in block_sizes} == {0}
    assert block_sizes[-1][1] < skewed.filter("key = 0").count() / 2
