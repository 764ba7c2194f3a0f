"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Each query reduces its operator's texts, spans or files to counts and digests that are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.common.batches import coerce_text
from clickmill.llm.decontamination import benchmark_overlaps
from clickmill.llm.identifiers import IDENTIFIER_PATTERNS
from clickmill.llm.language_model import score_documents
from clickmill.llm.licenses import scan_licenses
from clickmill.llm.neighbours import nearest_neighbours
from clickmill.llm.packing import Vocabulary, tokenize_and_split, assign_to_sequences
from clickmill.llm.repeats import remove_repeats
from clickmill.llm.sanitising import redact_personal_data
from clickmill.llm.sharding import write_shuffled_shards
from clickmill.llm.simhash import find_near_duplicate_groups
from clickmill.llm.toxicity import fit_lexicon, toxicity
from clickmill.session import new_work_path
from clickmill.sources.tables import table_path

WORD_BPE = Vocabulary("word_bpe_49k.json", end_id=1, by_word=True)


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(modulus: int) -> Column:
    """Deterministically hold out about one in ``modulus`` ids. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(0)


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every word covered by a 20-word window that also occurs earlier in the corpus."""
    normalised_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " "
        )
    )
    deduplicated = remove_repeats(_read_table(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _digest(normalised_text).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every vector whose id is divisible by 50."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect e-mail and IP addresses, card and phone numbers, and the terms that could disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return redact_personal_data(_read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ),
        _digest(format_spans(filter_spans(*IDENTIFIER_PATTERNS))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each segment."""
    segments = tokenize_and_split(_read_table(spark, data_dir), WORD_BPE)
    return assign_to_sequences(
        segments.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor language model trained on a 90% split."""
    return score_documents(
        _read_table(spark, data_dir), training=~_is_held_out(10)
    ).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license texts and notices in every document."""
    return scan_licenses(_read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a lexicon fitted on 80% of the labels."""
    documents = _read_table(spark, data_dir)
    lexicon = fit_lexicon(
        documents, _read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    )
    scored = documents.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        toxicity("text", lexicon).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within Hamming distance 3."""
    groups = find_near_duplicate_groups(
        _read_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    overlaps = benchmark_overlaps(
        _read_table(spark, data_dir),
        _read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled documents to 16 shards of equal row count and return each row's shard and slot."""
    return write_shuffled_shards(
        _read_table(spark, data_dir), new_work_path(spark, "shards"), shards=16
    ).select(
        "doc_id",
        (F.octet_length(coerce_text()).cast("long") + 1).alias("size"),
        F.crc32(coerce_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
