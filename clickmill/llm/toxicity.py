"""Toxicity scoring with a weighted lexicon and fuzzy matching for misspellings.

Each distinct word is matched against the lexicon trie using a Levenshtein automaton. A hit contributes
its term's weight times a context multiplier, which is much lower in quotations or reported speech and
higher when it addresses the reader. A passage's score is the probability that at least one hit is abusive,
``1 - exp(-total)``. A text's score is the maximum over a sliding window of passages, so scattered hits
do not accumulate in long texts. Labelled documents are used to add terms in any language and fit all weights.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import coverage_mask, distinct, sizes_to_offsets
from clickmill.llm.common.batches import map_chunks, apply_text_udf, coerce_text
from clickmill.llm.common.scratch import stored
from clickmill.llm.common.words import Words, compute_minhashes, unpunctuated
from clickmill.llm.misspellings import MAX_TERM_LETTERS, LexiconTrie
from clickmill.scaling.joins import lookup_join

# Common English insults, and an allowlist of harmless words with similar spellings.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum "
    "scumbag stupid trash worthless"
).split()
HARMLESS_LOOKALIKES = (
    "aesthetic apathetic batch birch blown boron botch brash butch closer crash crown discussing disguising "
    "disputing ditch down empathetic flown hitch itch laser loner looser lose loses lover lower maroon mormon "
    "pitch poser rash thrash witch wordless"
).split()

# Context cues for reported speech or discussion of a term, and for direct address.
REPORTING_WORDS = "called calling means quote quoted quoting said says slur term word words wrote".split()
SECOND_PERSON_WORDS = (
    "you your yourself u ur bist dein deine dich toi tu vous eres tú usted".split()
)

CONTEXT_WORDS = 6
PASSAGE_WORDS = 500
QUOTED, REPORTED, ADDRESSED = 0.1, 0.4, 2.0

_OPENING_QUOTE_PATTERN = re.compile('"|“|„|«|(?m:^)>'.encode())
_CLOSING_QUOTES = {
    opening.encode(): closing.encode()
    for opening, closing in ('""', "“”", "„“", "«»", ">\n")
}
_MASKING_CHARS = np.frombuffer(b"!$*@", np.uint8)

# With these priors, one exact hit in a neutral context scores just below 0.5, and two score well above it.
_PRIOR_WEIGHT = 0.6
_PRIOR_MISSPELT_WEIGHT = 0.45
_PRIOR_BACKGROUND = 0.01
_EXPECTED_TERMS = 100
_TERM_PRECISION = 0.9
_NEAR_DUPLICATE_HASHES = 3

# Evidence is summed in fixed point so that rounding does not depend on the other texts in a chunk.
_EVIDENCE_UNIT = 2.0**-30


class Lexicon(NamedTuple):
    """Terms with their exact-match and fuzzy-match ``weights``, and an allowlist of ``harmless`` words."""

    terms: Sequence[str]
    weights: np.ndarray
    harmless: Sequence[str] = ()
    background: float = _PRIOR_BACKGROUND


def build_lexicon(
    terms: Sequence[str] = INSULTS, harmless: Sequence[str] = HARMLESS_LOOKALIKES
) -> Lexicon:
    """Build a lexicon from lowercase terms using the prior weights; no labels are required."""
    return Lexicon(
        terms,
        np.tile([_PRIOR_WEIGHT, _PRIOR_MISSPELT_WEIGHT], (len(terms), 1)),
        harmless,
    )


def toxicity(
    text: Column | str, lexicon: Lexicon, passage_words: int = PASSAGE_WORDS
) -> Column:
    """Return the maximum toxicity score, from 0 to 1, over all windows of ``passage_words`` words.

    The score is independent of other rows. Null and empty texts get the background score.
    """
    if passage_words < 1:
        raise ValueError("A passage needs at least one word")
    matcher = _LexiconMatcher(lexicon.terms, lexicon.harmless)

    def score_texts(texts: pa.Array) -> pa.Array:
        hits = matcher.hits(texts)
        evidence = (
            hits["context"].to_numpy()
            * lexicon.weights.ravel()[hits["feature"].to_numpy()]
        )
        prefix_sums = sizes_to_offsets(
            np.rint(evidence / _EVIDENCE_UNIT).astype(np.int64)
        )
        text_indices = hits["text"].to_numpy()
        max_evidence = np.zeros(len(texts), np.int64)
        # Pad between texts by one passage length so that no window spans two texts.
        positions = hits["place"].to_numpy() + text_indices * passage_words
        np.maximum.at(
            max_evidence,
            text_indices,
            prefix_sums[np.searchsorted(positions, positions + passage_words)]
            - prefix_sums[:-1],
        )
        return pa.array(-np.expm1(-lexicon.background - max_evidence * _EVIDENCE_UNIT))

    return apply_text_udf(score_texts, "double", text)


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, regardless of ID. All columns are preserved."""
    return documents.filter(toxicity("text", lexicon) < threshold)


def _strip_punctuation_keep_masks(data: np.ndarray) -> np.ndarray:
    """Mark word bytes like ``unpunctuated``, but include masking characters between letters, as in "st*pid"."""
    is_word_byte = unpunctuated(data)
    gap_indices = (
        np.flatnonzero(
            is_word_byte[:-2]
            & ~is_word_byte[1:-1]
            & is_word_byte[2:]
            & (data[1:-1] != 0x20)
        )
        + 1
    )
    is_word_byte[gap_indices] = np.isin(data[gap_indices], _MASKING_CHARS)
    return is_word_byte


def _tokenize_lowercase(texts: pa.Array) -> tuple[Words, pa.Array]:
    words = Words(texts, _strip_punctuation_keep_masks, lower=True)
    return words, pc.utf8_lower(words.vocabulary.cast(pa.string()))


class _LexiconMatcher:
    def __init__(self, terms: Sequence[str], harmless: Sequence[str]) -> None:
        self._trie = LexiconTrie(terms)
        self._harmless = pa.array(harmless, pa.string())

    def hits(self, texts: pa.Array) -> pa.RecordBatch:
        """Return hits in order, with their ``text`` index, ``place``, ``word``, ``feature`` and ``context`` multiplier.

        ``place`` is the word position within the batch; ``feature`` indexes the flattened lexicon weights.
        """
        words, vocabulary = _tokenize_lowercase(texts)
        term_indices, edit_distances = self._trie.nearest(vocabulary)
        is_match = (term_indices >= 0) & (
            (edit_distances == 0) | ~np.asarray(pc.is_in(vocabulary, self._harmless))
        )
        hit_positions = np.flatnonzero(is_match[words.codes])
        text_indices = words.owners[hit_positions]
        codes = words.codes[hit_positions]
        context_starts = np.maximum(
            hit_positions - CONTEXT_WORDS, words.offsets[text_indices]
        )
        context_ends = np.minimum(
            hit_positions + CONTEXT_WORDS + 1, words.offsets[text_indices + 1]
        )

        def is_near(cues: Sequence[str]) -> np.ndarray:
            cue_positions = np.flatnonzero(
                np.asarray(pc.is_in(vocabulary, pa.array(cues)))[words.codes]
            )
            return np.searchsorted(cue_positions, context_starts) < np.searchsorted(
                cue_positions, context_ends
            )

        context = np.select(
            [
                _is_quoted(words, hit_positions),
                is_near(SECOND_PERSON_WORDS),
                is_near(REPORTING_WORDS),
            ],
            [QUOTED, ADDRESSED, REPORTED],
            1,
        )
        features = 2 * term_indices[codes] + (edit_distances[codes] > 0)
        return pa.record_batch(
            {
                "text": text_indices,
                "place": hit_positions,
                "word": vocabulary.take(codes),
                "feature": features,
                "context": context,
            }
        )


def _is_quoted(words: Words, hit_positions: np.ndarray) -> np.ndarray:
    """Return whether each hit is between quotation marks on one line, or on a line starting with ">"."""
    data = words.data.tobytes()
    quote_spans = [
        span
        for text_index in distinct(words.owners[hit_positions])
        for span in _find_quote_spans(
            data, *words.text_starts[text_index : text_index + 2]
        )
    ]
    starts, ends = np.array(quote_spans, np.int64).reshape(-1, 2).T
    return coverage_mask(starts, ends, len(data))[words.starts[hit_positions]]


def _find_quote_spans(data: bytes, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield the byte spans of quotations of any length in a newline-terminated text.

    A missing closing mark is searched for only once per line, which keeps the scan linear.
    """
    next_line_start, missing_marks = start, set()
    while match := _OPENING_QUOTE_PATTERN.search(data, start, end):
        if match.start() >= next_line_start:
            next_line_start = data.index(b"\n", match.start()) + 1
            missing_marks = set()
        start = match.end()
        closing = _CLOSING_QUOTES[match[0]]
        if (
            closing not in missing_marks
            and (closing_index := data.find(closing, start, next_line_start)) >= 0
        ):
            start = closing_index + len(closing)
            yield match.start(), start
        else:
            missing_marks.add(closing)


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = build_lexicon(),
    max_examples: int = 50_000,
    max_terms: int = 5_000,
    max_harmless: int = 100_000,
) -> Lexicon:
    """Extend a lexicon and fit its weights from ``labels``, with columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a deterministic sample of at most ``max_examples`` labelled texts, with exact and near
    duplicates removed. It adds up to ``max_terms`` terms and allowlists up to ``max_harmless`` words that
    resemble a term but are common in clean texts. Labels can be noisy, so new terms' weights are capped
    such that one mention in a neutral context cannot flag a text. Labels apply to whole documents rather
    than passages, so training counts every hit in a text.

    Null labels and labels with no matching document are ignored. A text is toxic if any of its labels is
    toxic. Without labels, the weights are unchanged.
    """
    examples = _sample_examples(documents, labels, max_examples)
    candidate_terms = _select_toxic_terms(examples, max_terms)
    new_terms = {
        term: probability
        for term, probability in candidate_terms.items()
        if term not in base_lexicon.terms
    }
    terms = [*base_lexicon.terms, *new_terms]
    prior_scales = np.array(list(new_terms.values())).reshape(-1, 1) ** 2
    prior = np.vstack(
        [
            base_lexicon.weights,
            prior_scales * [_PRIOR_WEIGHT, _PRIOR_MISSPELT_WEIGHT / 2],
        ]
    )

    matcher = _LexiconMatcher(terms, base_lexicon.harmless)

    def find_labelled_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
        hits = matcher.hits(batch["text"])
        hit_labels = batch.select(["example", "toxic"]).take(hits["text"])
        hits = hits.select(["word", "feature", "context"])
        return pa.record_batch(
            [*hit_labels.columns, *hits.columns],
            [*hit_labels.column_names, *hits.column_names],
        )

    schema = "example long, toxic boolean, word string, feature long, context double"
    hits = stored(map_chunks(examples, find_labelled_hits, schema), "hits")
    false_matches = _find_false_fuzzy_matches(hits, max_harmless)
    feature_totals = (
        hits.join(F.broadcast(false_matches), "word", "anti")
        .unionByName(examples.select("example", "toxic"), allowMissingColumns=True)
        .fillna({"feature": prior.size, "context": 1.0})
        # Aggregate clean examples together, since the likelihood needs only their per-feature totals.
        .groupBy(
            "toxic",
            F.when(F.col("toxic"), F.col("example")).otherwise(0).alias("example"),
            "feature",
        )
        .agg(F.round(F.sum("context"), 6).alias("amount"))
    )
    upper_bounds = np.full(prior.size + 1, np.inf)
    upper_bounds[base_lexicon.weights.size : prior.size] = _PRIOR_WEIGHT
    weights = _fit_weights(
        feature_totals.toArrow(),
        np.append(prior, base_lexicon.background),
        upper_bounds,
    )
    allowlist = sorted(
        {*base_lexicon.harmless, *false_matches.toArrow()["word"].to_pylist()}
    )
    return Lexicon(terms, weights[:-1].reshape(-1, 2), allowlist, float(weights[-1]))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated training sample with columns ``example`` (the text hash), ``toxic`` and ``text``."""
    doc_labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    texts = documents.select("doc_id", coerce_text().alias("text")).withColumn(
        "example", F.xxhash64("text")
    )
    sampled_labels = (
        texts.drop("text")
        .join(doc_labels, "doc_id")
        .groupBy("example")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy("example")
        .limit(max_examples)
    )
    minhashes = apply_text_udf(
        _compute_near_duplicate_hashes, "array<long>", "text"
    ).alias("likeness")
    sample = lookup_join(
        texts, sampled_labels, ["doc_id", "example"], hot={}
    ).dropDuplicates(["example"])
    sample = stored(sample.select("example", "toxic", "text", minhashes), "examples")
    deduplicated = sample.drop("text")
    for hash_index in range(_NEAR_DUPLICATE_HASHES):
        first_example = F.min(F.struct("example", "likeness")).alias("first")
        deduplicated = (
            deduplicated.groupBy("toxic", F.col("likeness")[hash_index])
            .agg(first_example)
            .select("toxic", "first.*")
        )
    return lookup_join(
        sample, deduplicated.select("example"), ["example"], "semi", hot={}
    )


def _compute_near_duplicate_hashes(texts: pa.Array) -> pa.ListArray:
    words = Words(texts, lower=True)
    hashes = np.stack(
        [compute_minhashes(words, seed) for seed in range(_NEAR_DUPLICATE_HASHES)],
        axis=1,
    )
    return pa.array(list(hashes), pa.list_(pa.int64()))


def _count_words_by_label(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each word's document frequency in the batch's toxic and clean texts."""
    words, vocabulary = _tokenize_lowercase(batch["text"])
    vocabulary = pc.dictionary_encode(vocabulary)
    vocab_size = len(vocabulary.dictionary)
    text_word_keys = distinct(
        words.owners * vocab_size + vocabulary.indices.to_numpy()[words.codes]
    )
    text_indices, codes = np.divmod(text_word_keys, max(vocab_size, 1))
    is_toxic = np.asarray(batch["toxic"])[text_indices]
    count = partial(np.bincount, minlength=vocab_size)
    return pa.record_batch(
        {
            "word": vocabulary.dictionary,
            "toxic": count(codes[is_toxic]),
            "clean": count(codes[~is_toxic]),
        }
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words overrepresented in toxic texts, mapped to their posterior probability of being toxic terms."""
    counts = (
        map_chunks(
            examples, _count_words_by_label, "word string, toxic long, clean long"
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") + F.col("clean") > 1)
    )
    counts = stored(counts, "word-counts")
    n_words, toxic_total, clean_total = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    term_toxic_rate = base_rate + _TERM_PRECISION * (1 - base_rate)
    log_odds = (
        F.col("toxic") * math.log(term_toxic_rate / base_rate)
        + F.col("clean") * math.log(1 - _TERM_PRECISION)
        + math.log(min(_EXPECTED_TERMS / n_words, 0.05))
    )
    top_terms = (
        counts.select("word", log_odds.alias("log_odds"))
        .filter((F.col("log_odds") > -1.5) & (F.length("word") <= MAX_TERM_LETTERS))
        .orderBy(F.desc("log_odds"), "word")
        .limit(max_terms)
    )
    return {word: 1 / (1 + math.exp(-logit)) for word, logit in top_terms.collect()}


def _find_false_fuzzy_matches(hits: DataFrame, max_words: int) -> DataFrame:
    """Return fuzzy-matched words found in two or more clean texts, and in at least as many clean as toxic texts."""
    toxic_count, clean_count = (
        F.count_if(F.col("toxic") == label) for label in (True, False)
    )
    return (
        hits.filter(F.col("feature") % 2 == 1)
        .select("word", "example", "toxic")
        .distinct()
        .groupBy("word")
        .agg(toxic_count.alias("toxic"), clean_count.alias("clean"))
        .filter(F.col("clean") >= F.greatest("toxic", F.lit(2)))
        .orderBy(F.desc("clean"), "word")
        .limit(max_words)
        .select("word")
    )


def _fit_weights(
    feature_totals: pa.Table, prior: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Compute MAP weight estimates under Gamma priors with modes at ``prior``. The objective is concave."""
    feature_totals = feature_totals.sort_by(
        [("example", "ascending"), ("feature", "ascending")]
    )
    is_toxic, examples, features, values = (
        column.to_numpy() for column in feature_totals.columns
    )
    linear_penalty = 1 + np.bincount(features[~is_toxic], values[~is_toxic], len(prior))
    rows, features, values = (
        np.unique(examples[is_toxic], return_inverse=True)[1],
        features[is_toxic],
        values[is_toxic],
    )

    def sum_evidence(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[features]).astype(float)

    def log_posterior(weights: np.ndarray) -> float:
        return (
            np.log(-np.expm1(-sum_evidence(weights))).sum()
            + prior @ np.log(weights)
            - linear_penalty @ weights
        )

    weights, step_size = np.maximum(prior, 1e-6), 0.5
    while step_size > 1e-4:
        clean_prob = np.exp(-sum_evidence(weights))
        positive_gradient = prior / weights + np.bincount(
            features, values * (clean_prob / (1 - clean_prob))[rows], len(prior)
        )
        candidate_weights = np.clip(
            weights * (positive_gradient / linear_penalty) ** step_size,
            1e-9,
            upper_bounds,
        )
        if log_posterior(candidate_weights) > log_posterior(weights) + 1e-7:
            weights = candidate_weights
        else:
            step_size /= 2
    return weights
