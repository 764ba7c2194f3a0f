"""Tests for redacting PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from clickmill.llm import sanitising
from clickmill.llm.sanitising import (
    Policy,
    redact_personal_data,
    revealing_terms,
    sanitise,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    max_partition_share,
    generate_text,
)


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference_patterns(spark, many_groups):
    rng = random.Random(6)
    identifiers = [
        "a@example.org",
        "192.0.2.1",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
    ]
    fragments = [*identifiers, *"@.-+_ (é\n٣7", "1.2.3.256", "0001"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_500)),
    ]
    actual = collect_by_id(
        redact_personal_data(
            documents(spark, enumerate(texts)), Policy(min_witnesses=10_000)
        )
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span.values()) for span in actual[doc_id]["spans"]
        ] == reference_pii_spans(text)
        assert (actual[doc_id]["text"] == text) == (not reference_pii_spans(text))


def test_long_character_runs_take_linear_time(spark):
    text = f"{'a' * 500_000} @ {'9' * 500_000} 1.1 +{'1' * 500_000}x a@example.org"
    assert (
        redact_personal_data(documents(spark, [(1, text)]))
        .first()
        .text.endswith("x [EMAIL]")
    )


@pytest.fixture(scope="module")
def town():
    rng = random.Random(7)
    neutral_texts = [f"the quiet {generate_text(rng, 20, 30)}" for _ in range(95)]
    pii_texts = [
        f"{generate_text(rng, 40, 30)} the Quorvath Xandle at QV@example.org {generate_text(rng, 9, 30)}"
        for _ in range(4)
    ]
    return list(enumerate([*neutral_texts, *pii_texts, "é, ask quorvath!"]))


def test_disclosure_is_mutual_information_over_information_content(spark, town):
    actual = dict(revealing_terms(documents(spark, town)).collect())
    partial_score = math.log((3 / 4) / (4 / 100)) / -math.log(4 / 100)
    assert actual == pytest.approx(
        {"quorvath": partial_score, "xandle": 1, "x*": 1, "at": 1, "a*": partial_score}
    )
    full_disclosure_df = revealing_terms(
        documents(spark, town), Policy(max_disclosure=1)
    )
    assert set(dict(full_disclosure_df.collect())) == {"xandle", "x*", "at"}


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast", "shuffled"]
)
def test_quasi_identifiers_are_generalised_or_removed_across_corpus(
    spark, town, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sanitising, "BROADCAST_TERM_BYTES", broadcast_bytes)
    actual = collect_by_id(redact_personal_data(documents(spark, town)))
    assert "the q* [REMOVED] [REMOVED] [EMAIL] " in actual[95]["text"]
    assert actual[99]["text"] == "é, ask q*!"
    assert actual[99]["spans"] == [{"kind": "generalised", "start": 7, "end": 15}]
    assert all(
        (actual[doc_id]["text"], actual[doc_id]["spans"]) == (text, [])
        for doc_id, text in town[:95]
    )


def test_duplicates_with_quasi_identifier_do_not_skew_partitions(
    spark, town, monkeypatch, as_if_huge
):
    monkeypatch.setattr(sanitising, "BROADCAST_TERM_BYTES", -1)
    duplicates = list(enumerate([town[95][1]] * 300, 100))
    redacted_df = redact_personal_data(documents(spark, town + duplicates))
    (text,) = {
        row["text"]
        for doc_id, row in collect_by_id(redacted_df).items()
        if doc_id >= 100
    }
    assert "Xandle" not in text and "[EMAIL]" in text
    assert max_partition_share(redacted_df) < 0.5


@pytest.mark.parametrize("copies", [1, 40])
def test_surname_next_to_single_email_is_generalised(spark, town, copies):
    pii_rows = list(enumerate(["the Quorvath qv@example.org"] * copies, 95))
    actual = collect_by_id(redact_personal_data(documents(spark, town[:95] + pii_rows)))
    assert {actual[doc_id]["text"] for doc_id, _ in pii_rows} == {"the q* [EMAIL]"}
    assert all(
        (actual[doc_id]["text"], actual[doc_id]["spans"]) == (text, [])
        for doc_id, text in town[:95]
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast", "shuffled"]
)
def test_single_cooccurrence_redacts_only_documents_containing_entity(
    spark, town, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sanitising, "BROADCAST_TERM_BYTES", broadcast_bytes)
    rows = [*town[:95], (95, "the Quorvath qv@example.org"), (96, "ask Quorvath")]
    actual = collect_by_id(
        redact_personal_data(documents(spark, rows), Policy(max_disclosure=0.8))
    )
    assert [actual[doc_id]["text"] for doc_id in (95, 96)] == [
        "the q* [EMAIL]",
        "ask Quorvath",
    ]


def test_detects_name_far_from_email_and_counts_duplicates_once(spark, town):
    rng = random.Random(8)
    pii_texts = [
        f"Quorvath {generate_text(rng, 300, 30)} qv@example.org" for _ in range(4)
    ]
    rows = town[:95] + list(enumerate([*pii_texts, *["ask quorvath"] * 30], 95))
    actual = dict(revealing_terms(documents(spark, rows)).collect())
    assert actual == pytest.approx(
        {"quorvath": math.log((3 / 4) / (4 / 100)) / -math.log(4 / 100)}
    )


def test_redacted_words_match_brute_force(spark, many_groups):
    rng = random.Random(9)
    emails = [f"{name}@example.org" for name in "abcdefghijkl"]
    texts = []
    for _ in range(80):
        doc_emails = rng.sample(emails, rng.choice([0, 0, 0, 0, 1, 2]))
        names = [
            name
            for email in doc_emails
            for name in (email[0] * 3, email[0] * 4)
            if rng.random() < 0.8
        ]
        texts.append(
            [*names, *(f"w{rng.randrange(600)}x" for _ in range(30)), *doc_emails]
        )
    texts += [["aaa", "bbbb"], ["lone", "w1x", "y@example.org", "z@example.org"]]
    postings = {
        word: {n for n, text in enumerate(texts) if word in text}
        for text in texts
        for word in text
    }

    def discloses_entity(word, entity, doc_id):
        lacks_entity = doc_id not in postings[entity]
        n_joint = len(postings[word] & postings[entity]) - lacks_entity
        prior = len(postings[entity]) / len(texts)
        return (
            n_joint > 0
            and math.log(n_joint / (len(postings[word]) - lacks_entity) / prior)
            / -math.log(prior)
            >= 0.8
        )

    rows = list(enumerate(" ".join(text) for text in texts + texts[:40]))
    actual = collect_by_id(
        redact_personal_data(documents(spark, rows), Policy(max_disclosure=0.8))
    )
    entities = {word for word in postings if "@" in word}
    for doc_id, text in rows:
        redacted = {
            text[span["start"] : span["end"]] for span in actual[doc_id]["spans"]
        } - entities
        words = set(text.split()) - entities
        assert redacted == {
            word
            for word in words
            if any(discloses_entity(word, e, doc_id % len(texts)) for e in entities)
        }


def test_redacts_protected_words_and_generalises_with_taxonomy(spark):
    texts = [
        "she takes zorbex for Gloomitis",
        "gloomitis for she takes zorbex",
        *["she takes medicine for"] * 20,
    ]
    policy = Policy(protected=("gloomitis",), broader={"zorbex": "medicine"})
    actual = collect_by_id(sanitise(documents(spark, enumerate(texts)), policy))
    assert actual[0]["text"] == "she takes medicine for [PROTECTED]"


def test_counts_duplicates_once_and_preserves_columns(spark):
    rows = [*[(1, "rare word 192.0.2.1")] * 5, (None, None), (None, "other")]
    expected = [*[(1, "[REMOVED] [REMOVED] [IP]")] * 5, (None, None), (None, "other")]
    assert (
        sanitise(documents(spark, rows)).collect()
        == documents(spark, expected).collect()
    )
