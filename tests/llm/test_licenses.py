"""Test license detection on documents with known licenses. The modified license texts are synthetic."""

import random
import re
from importlib.resources import files

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from clickmill.llm.license_templates import TEMPLATES, Template
from clickmill.llm.licenses import banded_alignment, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    mutate_text,
)


def render_template(template):
    return " ".join(re.sub("[{}]", "", template.text).split()).rstrip("/.")


def best_local_alignment_score(template, text, band_width):
    scores = {}
    for i, word in enumerate(template):
        for j in range(i, i + band_width):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if word == text[j] else -1)
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    return max(scores.values())


def test_banded_alignment_score_matches_dynamic_programming_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        template = rng.integers(5, size=15)
        text = rng.integers(5, size=21)
        template_pos, text_pos = banded_alignment(
            sliding_window_view(text, 7) == template[:, None]
        )
        assert (
            (template[template_pos] == text[text_pos]).all()
            and (np.diff(template_pos) > 0).all()
            and (np.diff(text_pos) > 0).all()
        )
        score = (
            2 * len(template_pos)
            - (np.maximum(np.diff(template_pos), np.diff(text_pos)) - 1).sum()
        )
        assert score == best_local_alignment_score(template, text, 7)


def test_distinguishes_each_template_from_similar_templates(spark, many_groups):
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, n % 3 * 20)} {render_template(template)} {generate_text(rng, n % 2 * 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    matches_by_id = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    for doc_id, template in enumerate(TEMPLATES):
        row = matches_by_id[doc_id]
        assert (row["license"], row["form"], row["coverage"]) == (
            template.license,
            template.form,
            1.0,
        )
        assert texts[doc_id][row["start"] : row["end"]] == render_template(template)


def test_coverage_is_fraction_of_template_words_matched(spark):
    rng = random.Random(12)
    mit_text = render_template(
        next(template for template in TEMPLATES if template[:2] == ("MIT", "text"))
    )
    words = mit_text.split()
    texts = [
        mutate_text(rng, mit_text, 16),
        " ".join([*words[:60], generate_text(rng, 12), *words[60:100], *words[115:]]),
        mit_text.upper().replace(", ", ",\n * "),
        " ".join(words[:50]),
        " ".join(rng.sample(words, len(words))),
        "Released under the Zlib License. All wrongs reserved.",
    ]
    matches_by_id = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert [matches_by_id[n]["coverage"] for n in range(3)] == pytest.approx(
        [0.9, 0.91, 1], abs=0.015
    )
    assert [matches_by_id[n]["license"] for n in range(6)] == ["MIT"] * 3 + [None] * 3


def test_long_licenses_match_in_full_with_or_without_appendix(spark):
    names = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    full_texts = [
        (files("clickmill.llm") / "license_texts" / f"{name}.txt").read_text(
            encoding="utf-8"
        )
        for name in names
    ]
    texts = [
        *full_texts,
        *(text.split("END OF TERMS AND CONDITIONS")[0] for text in full_texts),
    ]
    matches_by_id = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    for doc_id, name in enumerate(names * 2):
        row = matches_by_id[doc_id]
        assert (row["license"], row["form"]) == (name, "text")
        assert row["end"] - row["start"] > 0.99 * len(texts[doc_id].strip())


def test_reports_every_occurrence_in_long_documents(spark):
    text = f"Licensed under CC BY-NC 4.0. {generate_text(random.Random(1), 200_000)} {'All rights reserved. ' * 50}"
    counts = (
        scan_licenses(documents(spark, [(None, text)] * 2))
        .groupBy("doc_id", "license")
        .count()
    )
    assert sorted(counts.collect()) == [
        (None, "CC-BY-NC-4.0", 2),
        (None, "LicenseRef-All-Rights-Reserved", 100),
    ]


def test_keeps_unmatched_documents_and_accepts_custom_templates(spark):
    texts = [*EDGE_CASE_TEXTS, "for internal", "use only", "For internal use only"]
    custom_templates = [
        Template("LicenseRef-Internal", "notice", "for {internal} use only")
    ]
    matches_by_id = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), custom_templates)
    )
    assert [matches_by_id[n]["license"] for n in range(len(texts))] == [None] * (
        len(texts) - 1
    ) + ["LicenseRef-Internal"]


def test_detects_spdx_tags_in_source_files(spark):
    tags = ["MIT", "GPL-2.0-or-later", "LGPL-2.1-only", "CC-BY-NC-SA-4.0", "Apache-1.1"]
    source_files = [
        f"// SPDX-License-Identifier: {tag}\nint main() {{}}" for tag in tags
    ]
    matches_by_id = collect_by_id(
        scan_licenses(documents(spark, enumerate(source_files)))
    )
    assert [matches_by_id[n]["license"] for n in range(5)] == [
        "MIT",
        "GPL-2.0",
        "LGPL-2.1",
        "CC-BY-NC-SA-4.0",
        None,
    ]
