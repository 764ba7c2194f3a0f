"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006).

Each context word has a Chinese restaurant process (CRP) over the tokens that follow it. Each CRP table
is labelled with a word and contributes one count to the shared root process. Seating arrangements are
drawn by Gibbs sampling, and a token's probability is averaged over several samples.

Nothing is pruned or broadcast. Texts, bigrams and words are each partitioned into bounded-size groups
that exchange counts in batches. Bigrams are partitioned by both words to avoid hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.batches import select_id_and_text
from clickmill.llm.pitman_yor.counts import count_bigrams, count_words, encode
from clickmill.llm.pitman_yor.gibbs import Sampler, sample_seatings
from clickmill.llm.pitman_yor.scoring import SMOOTHING, score_blocks


def score_documents(
    documents: DataFrame, training: Column | None = None, sampler: Sampler = Sampler()
) -> DataFrame:
    """Train on the rows where ``training`` is true (all by default), then score every row.

    Text is split on ASCII whitespace with A-Z lower-cased, and an end token is appended; a null or empty
    text has only the end token. Words unseen in training share one out-of-vocabulary entry. Each output
    row has ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``, ``train_tokens``, its log10 probability
    as ``score``, its ``perplexity``, and a baseline ``unigram_score`` with add-0.1 smoothing.

    Duplicate rows are each counted and scored, and ids may be null. With no training rows, every
    token is out of vocabulary and both scores are 0.
    """
    if sampler.samples < 1 or not all(
        0 < p.discount < 1 and p.strength > 0 for p in (sampler.context, sampler.root)
    ):
        raise ValueError(
            "The sampler needs a sample, discounts between 0 and 1, and positive strengths"
        )
    training = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    blocks, layout = encode(
        select_id_and_text(documents, training.alias("is_training"))
    )
    bigram_counts = count_bigrams(blocks, layout, sampler.context)
    word_counts = count_words(bigram_counts, layout)
    n_tokens, n_words = (
        total or 0
        for total in word_counts.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    )
    seatings = sample_seatings(bigram_counts, word_counts, n_words, layout, sampler)
    log_unigram_total = F.log10(F.lit(n_tokens + SMOOTHING * (n_words + 1)))
    return score_blocks(
        blocks, bigram_counts, seatings, n_words, layout, sampler
    ).select(
        "doc_id",
        "is_training",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_unigram_total).alias(
            "unigram_score"
        ),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
