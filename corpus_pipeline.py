"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.common.scratch import stored
from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.packing import tokenize_and_split, assign_to_sequences
from clickmill.llm.queries import WORD_BPE
from clickmill.llm.sanitising import sanitise
from clickmill.llm.simhash import drop_near_duplicates
from clickmill.llm.toxicity import drop_toxic, fit_lexicon
from clickmill.sources.tables import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the labelled documents and drop every document it flags."""
    return drop_toxic(
        docs, fit_lexicon(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter item in full."""
    return drop_contaminated(
        docs, spark.read.parquet(table_path(sf_dir, "benchmark")), window=10
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal identifiers and terms that reveal them, then recompute ``n_chars`` if present."""
    sanitised = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return sanitised.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per segment with its token IDs and sequence position."""
    return assign_to_sequences(tokenize_and_split(docs, WORD_BPE))


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", reject_contaminated),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
