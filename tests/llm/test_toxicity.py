"""Tests for fuzzy matching, context-aware toxicity scoring and lexicon fitting. The abusive texts are synthetic."""

import functools
import random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm.misspellings import LexiconTrie, allowed_edits
from clickmill.llm.toxicity import drop_toxic, fit_lexicon, build_lexicon, toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, mutate_text

LABELS_SCHEMA = "doc_id long, toxic int"


@functools.cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [edit_distance(one[1:], other[1:]) - (one[0] == other[0])]
    costs += [edit_distance(one[1:], other), edit_distance(one, other[1:])]
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(edit_distance(one[2:], other[2:]))
    return 1 + min(costs)


def compute_scores(spark, texts, lexicon):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity("text", lexicon)
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def test_fuzzy_lookup_matches_brute_force():
    rng = random.Random(13)
    terms = ["".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(40)]
    words = ["abc" * 40, "漢"]
    for term in terms * 15:
        chars = list(term)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + 2] = rng.choice(
                [chars[pos : pos + 2][::-1], rng.choices("abcéz", k=rng.randint(1, 3))]
            )
        words.append("".join(chars))
    terms, words = (
        [w for w in group if w and not any(c * 3 in w for c in w)]
        for group in (terms, words)
    )
    for word, term, edits in zip(words, *LexiconTrie(terms).nearest(pa.array(words))):
        candidates = [
            (d, n)
            for n, t in enumerate(terms)
            if (d := edit_distance(word, t)) <= allowed_edits(len(t))
        ]
        assert ((edits, term) if term >= 0 else None) == min(candidates, default=None)


def test_distinguishes_abuse_from_quotations_and_harmless_text(spark):
    abusive = [
        "You idiot.",
        "you are so stuipd",
        "what a st*pid m0r0n",
        "STUUUUPID—worthles",
        'He said "hello" and "bye", you moron',
        f"{generate_text(random.Random(1), 300_000)} you imbecile",
    ]
    harmless = [
        'The troll wrote "you stupid idiot" and was banned.',
        "Il a écrit « you stupid idiot » hier.",
        "> you stupid idiot\nPlease stay polite.",
        "The word idiot or moron means a fool.",
        "Take out the trash.",
        "Your car came closer to a crash, and you felt lower.",
        *EDGE_CASE_TEXTS,
    ]
    scores = compute_scores(spark, abusive + harmless, build_lexicon())
    assert (scores >= 0.5).tolist() == [True] * len(abusive) + [False] * len(harmless)
    assert ((scores > 0) & (scores <= 1)).all()


def test_quotation_marks_are_paired_at_any_distance(spark):
    # The insults and unmatched quotation marks are synthetic test data.
    filler, insult = "ka " * 1_000, "you stupid idiot"
    quoted = [
        f"{opening}{filler}{insult}{closing}"
        for opening, closing in ('""', "“”", "„“", "«»")
    ]
    unquoted = [
        f'"{filler}" {insult} "bye"',
        f'"" {insult} "bye"',
        f"{'«' * 200_000} {insult}\n»",
    ]
    quoted_score, unquoted_score, *scores = compute_scores(
        spark, [f'"{insult}"', insult, *quoted, *unquoted], build_lexicon()
    )
    assert quoted_score < 0.5 < unquoted_score
    assert scores == [quoted_score] * len(quoted) + [unquoted_score] * len(unquoted)


def test_document_score_is_max_passage_score_regardless_of_length(spark):
    def join_with_filler(distance, *words):
        return (" ka" * (distance - 1) + " ").join(words)

    texts = [
        "trash",
        join_with_filler(500, *["trash", "clown"] * 100),
        "trash clown",
        join_with_filler(499, "trash", "clown"),
        join_with_filler(2_000, "trash", "clown", "trash clown"),
    ]
    one_hit_score, isolated_hits_score, *two_hit_scores = compute_scores(
        spark, texts, build_lexicon()
    )
    assert (
        one_hit_score
        == isolated_hits_score
        < 0.5
        < min(two_hit_scores)
        == max(two_hit_scores)
    )


def test_fitted_lexicon_learns_new_terms_and_classifies_held_out_texts(spark):
    rng = random.Random(14)
    slurs = ["grubnak", "flerbish", "kalémiq", "snorgle", "vexwort"]
    texts = [
        " ".join([generate_text(rng, 60), *rng.choices(slurs, k=3 * (n % 8 == 0))])
        for n in range(900)
    ]
    near_duplicates = [
        mutate_text(rng, f"{texts[0]} bystander {texts[1]}", 1) for _ in range(60)
    ]
    rows = [
        *enumerate(texts[:600] + near_duplicates),
        (0, texts[0]),
        (None, "snorgle"),
        (700, None),
    ]
    labels = [(n, int(n % 8 == 0 or n >= 600)) for n in range(660)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (9_999, 1),
    ]
    lexicon = fit_lexicon(
        documents(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_examples=600,
    )
    assert set(slurs) <= set(lexicon.terms)
    is_toxic = (
        compute_scores(
            spark,
            [*texts[600:], "you grubnack, you flrebish vexwart", "a bystander"],
            lexicon,
        )
        >= 0.5
    )
    assert is_toxic.tolist() == [n % 8 == 0 for n in range(600, 900)] + [True, False]


def test_uses_default_lexicon_without_labels_and_preserves_clean_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    df = documents(spark, [*clean_rows, (1, "you idiot")])
    lexicon = fit_lexicon(df, spark.createDataFrame([], LABELS_SCHEMA))
    assert lexicon.weights == pytest.approx(build_lexicon().weights)
    assert drop_toxic(df, lexicon).collect() == documents(spark, clean_rows).collect()
