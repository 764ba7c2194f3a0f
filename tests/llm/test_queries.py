"""Tests for the built-in corpus queries and the pipeline, on the shared tables and on empty tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickmill.llm import queries
from clickmill.llm.__main__ import main
from clickmill.llm.common.scratch import stored
from clickmill.menu import get_public_functions
from clickmill.specification import load_sql
from tests.llm.corpora import documents
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_sanitising import reference_pii_spans
from tests.llm.test_simhash import plain_fingerprint
from tests.support.ahead import prefetch_results
from tests.support.comparison import assert_same_rows, run_sql

TABLES = ("documents", "embeddings", "benchmark", "labels")
QUERIES = {**get_public_functions(queries), "pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()}


@pytest.fixture(scope="module")
def empty_folder(tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name, table in tables.items():
        pq.write_table(table[:0], path / f"{name}.parquet")
    return path


@pytest.mark.parametrize("name", ["substring_dedup", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, folder, tables, name):
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(folder, load_sql(name), **tables)
    )


def test_embedding_neighbours_meet_recall_threshold(spark, folder, tables):
    vectors = np.array(tables["embeddings"].sort_by("vec_id")["embedding"].to_pylist())
    assert (
        compute_recall(queries.embedding_neighbours(spark, folder).collect(), vectors)
        >= 0.9
    )


def test_pii_counts_and_digests_match_reference(spark, folder, texts):
    rows = queries.personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        span_strings, counts = [":".join(map(str, span)) for span in spans], Counter(
            span[0] for span in spans
        )
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))


def test_sequence_packing_preserves_tokens_with_little_padding(spark, folder, texts):
    tokenizer = Tokenizer.from_str(queries.WORD_BPE.read())
    token_ids = {
        n: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4")
        for n, t in texts.items()
    }
    sequence_lengths = Counter()
    for row in queries.sequence_packing(spark, folder).orderBy("offset").collect():
        doc_tokens = token_ids[row.doc_id]
        assert (row.doc_tokens, row.ids_crc32) == (
            len(doc_tokens),
            zlib.crc32(doc_tokens[row.start :][: row.length]),
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2_048
    assert (
        sum(map(len, token_ids.values()))
        == sequence_lengths.total()
        > 0.98 * 2_048 * len(sequence_lengths)
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, folder, texts
):
    rows = [
        row
        for row in queries.language_model_scores(spark, folder).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_license_scan_detects_license_notices(spark, folder, texts):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        (n, spdx_id)
        for n, text in texts.items()
        for notice, spdx_id in notices.items()
        if notice in text
    }
    assert {
        row[:2] for row in queries.license_scan(spark, folder).dropna().collect()
    } == expected


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    scored_df = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(scored_df.select("toxic", "predicted").collect())
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_component(
    spark, folder, texts
):
    rows = queries.simhash_groups(spark, folder).collect()
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )
    assert all(
        row.fingerprint == f"{plain_fingerprint(texts[row.doc_id]) % 2**64:016x}"
        for row in rows
    )


def test_shards_are_balanced_and_contain_every_document(spark, folder, texts):
    rows = queries.shuffled_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_cli_runs_query(spark, folder, texts, tmp_path):
    main(["benchmark_contamination", folder, str(tmp_path / "leaks")], spark)
    assert len(pq.read_table(tmp_path / "leaks")) == len(texts)


def test_pipeline_deduplicates_and_retains_most_documents(spark, folder, texts):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    }
    assert (
        0.6 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
        < 0.9 * len(texts)
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_folder):
    yield from prefetch_results(
        request, lambda name: QUERIES[name](spark, str(empty_folder)).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_empty_results(on_empty_tables, name):
    assert on_empty_tables(name) == []
