"""Tests that the two-pass shuffle preserves rows and produces a reproducible, uniformly random order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickmill.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_writes_each_row_once_to_balanced_shards(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30),
        *[(None, "again")] * 100,
        *[(3, "one")] * 5,
    ]
    df = documents(spark, rows)
    path = tmp_path / "shards"
    shuffled_df = write_shuffled_shards(
        df.withColumn("slot", F.lit("old")), str(path), 4, bucket_bytes=50_000
    )
    assert Counter(shuffled_df.drop("shard", "slot").collect()) == Counter(df.collect())
    for shard, size in enumerate([79, 79, 79, 78]):
        shard_table = pq.ParquetDataset(
            sorted((path / f"shard={shard}").glob("*.parquet"))
        ).read()
        assert shard_table["slot"].to_pylist() == list(range(size))
        assert 10 < shard_table["doc_id"].null_count < 40


def test_order_depends_on_seed_not_input_order(spark, tmp_path):
    df = documents(spark, [(doc_id, "same") for doc_id in range(2_000)])

    def get_shuffled_ids(input_df, seed, dir_name):
        shuffled_df = write_shuffled_shards(
            input_df, str(tmp_path / dir_name), 3, seed, bucket_bytes=100_000
        )
        return [row.doc_id for row in shuffled_df.orderBy("shard", "slot").collect()]

    doc_ids = get_shuffled_ids(df, 1, "first")
    assert (
        doc_ids
        == get_shuffled_ids(df.repartition(7), 1, "again")
        != get_shuffled_ids(df, 2, "other")
    )
    assert abs(np.corrcoef(doc_ids, range(2_000))[0, 1]) < 0.1
    assert abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1]) < 0.1


def test_shuffles_distinct_rows_with_same_id_and_text(spark, tmp_path):
    df = spark.range(900).selectExpr(
        "IF(id < 300, NULL, id) AS doc_id", "'same' AS text", "id AS page"
    )

    def get_shuffled_pages(input_df, dir_name):
        shuffled_df = write_shuffled_shards(
            input_df, str(tmp_path / dir_name), 3, bucket_bytes=6_000
        )
        return np.array(
            [row.page for row in shuffled_df.orderBy("shard", "slot").collect()]
        )

    pages = get_shuffled_pages(df, "first")
    assert all(
        70 < null_id_count < 130
        for null_id_count in (pages < 300).reshape(3, -1).sum(axis=1)
    )
    assert (pages == get_shuffled_pages(df.orderBy(F.desc("page")), "again")).all()


def test_handles_fewer_rows_than_shards_and_rejects_existing_path(spark, tmp_path):
    df = documents(spark, [(1, "a"), (2, "b" * 3_000_000)])
    path = str(tmp_path / "shards")
    assert [
        row.slot
        for row in write_shuffled_shards(df, path, bucket_bytes=1 << 20).collect()
    ] == [0, 0]
    with pytest.raises(AnalysisException):
        write_shuffled_shards(df, path)


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(12_000))
    assert len(counts) == 6 and all(1_850 < count < 2_150 for count in counts.values())
