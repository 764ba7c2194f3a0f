"""Test that operators returning full rows preserve columns of any name and type."""

import pytest

from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.sanitising import sanitise
from clickmill.llm.sharding import write_shuffled_shards
from clickmill.llm.simhash import drop_near_duplicates
from clickmill.llm.toxicity import drop_toxic, fit_lexicon
from clickmill.session import new_work_path
from tests.support.ahead import prefetch_results

COLUMNS = [
    "CAST(id AS int) AS doc_id",
    "repeat(concat('word', id, ' and ', id * 7, ' '), 5) AS text",
    "map('k', id) AS tags",
    "named_struct('text', 'inner', 'list', array(id, NULL)) AS ROW",
    "X'FF00' AS `meta.raw`",
    "CAST(id AS decimal(30, 4)) AS `count`",
    "timestamp_micros(id) AS row_hash",
]

OPERATORS = {
    "toxicity": lambda rows: drop_toxic(
        rows, fit_lexicon(rows, rows.selectExpr("doc_id", "0 AS toxic"))
    ),
    "near-duplicates": drop_near_duplicates,
    "decontamination": lambda rows: drop_contaminated(
        rows, rows.selectExpr("doc_id AS item_id", "'other' AS text")
    ),
    "sanitising": sanitise,
    "sharding": lambda rows: write_shuffled_shards(
        rows, new_work_path(rows.sparkSession, "odd")
    ).drop("shard", "slot"),
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 4, 1, 1).selectExpr(*COLUMNS)


@pytest.fixture(scope="module")
def on_doubled_rows(request, rows):
    yield from prefetch_results(
        request,
        lambda name: OPERATORS[name](rows.union(rows)).orderBy("doc_id").collect(),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_clean_rows_pass_through_unchanged(rows, on_doubled_rows, name):
    copies = 1 if name == "near-duplicates" else 2
    expected = [row.asDict() for row in rows.collect() for _ in range(copies)]
    assert [row.asDict() for row in on_doubled_rows(name)] == expected
