"""Tests for license scanning: parity with a naive phrase search and fuzzy matching of edited notices."""

import re

import pytest

from commitlake.llm import licenses, queries
from commitlake.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import (
    make_documents,
    sort_records,
    make_edge_case_records,
    use_join_strategy,
    generate_text,
)
from tests.support import collect_dicts

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT_LICENSE_TEXT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def find_base_phrase_positions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return len(words), sorted(
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    )


def detect_spans(spark, texts, **options):
    result_df = licenses.scan_licenses(
        make_documents(spark, enumerate(texts)), **options
    )
    return [row["spans"] for row in collect_dicts(result_df.orderBy("doc_id"))]


def test_sample_matches_reference(spark, sample_folder, sample_records):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.license_labels(spark, sample_folder))
    }
    assert len(rows_by_id) == len(sample_records)
    for doc_id, text in sample_records:
        (n_words, matches), row = find_base_phrase_positions(text), rows_by_id[doc_id]
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert list(row.values())[1:6] == [
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        ]
        assert labels <= set(row["labels"].split(",")) and (row["score"] > 0) == bool(
            row["labels"]
        )
        assert (
            "gpl-3" in row["labels"] or "General Public License, version 3" not in text
        )
        assert not row["labels"] or re.search("(?i)licen[sc]e|rights|cc by", text)


def test_finds_all_base_phrase_matches_in_edge_cases(spark):
    texts = [
        "CC-BY-NC" + " cc by nc" * 500,
        "under the mit under the MIT\nlicense the mit license, under the mit licenseé",
        "Apache_License;Version 2.0 apache license version 20 cc by ncé cc by",
        "under the mİt license cc by nc",
    ]
    records = [
        *enumerate(texts),
        (2, texts[2]),
        (None, "cc by nc"),
        *make_edge_case_records(),
    ]
    with use_join_strategy(spark, large=True):
        actual = collect_dicts(licenses.scan_licenses(make_documents(spark, records)))
    assert sort_records(
        (
            row["doc_id"],
            row["n_words"],
            [
                (span["first_word"], span["label"])
                for span in row["spans"]
                if span["base"]
            ],
        )
        for row in actual
    ) == sort_records(
        (doc_id, *find_base_phrase_positions(text)) for doc_id, text in records
    )


def test_edited_passage_yields_one_span_across_alignment_diagonals(spark):
    edited_text = (
        MIT_LICENSE_TEXT.replace("hereby ", "")
        .replace("any person", "any real or legal person")
        .replace("merge", "mix")
    )
    (span,), adjacent_spans = detect_spans(
        spark,
        [
            f"{generate_text(1, 10)} {edited_text} {generate_text(2)}",
            f"{edited_text} {MIT_LICENSE_TEXT}",
        ],
    )
    assert (span["label"], span["first_word"], span["last_word"]) == (
        "mit",
        10,
        9 + find_base_phrase_positions(edited_text)[0],
    )
    assert 0.9 < span["similarity"] < 1 and not span["base"]
    assert [adjacent_span["similarity"] for adjacent_span in adjacent_spans] == [
        span["similarity"],
        1.0,
    ]


@pytest.mark.parametrize(("min_similarity", "most"), [(0.8, 12), (0.6, 32)])
def test_tolerates_insertions_up_to_similarity_threshold(spark, min_similarity, most):
    # The insertions are synthetic.
    words = MIT_LICENSE_TEXT.split()
    insertion_sizes = range(8, most + 2)
    texts = [
        " ".join([*words[:24], *["filler"] * size, *words[24:]])
        for size in insertion_sizes
    ]
    similarities = [
        [span["similarity"] for span in spans]
        for spans in detect_spans(spark, texts, min_similarity=min_similarity)
    ]
    assert similarities == [
        [49 / (49 + size)] if size <= most else [] for size in insertion_sizes
    ]


def test_matches_long_repetitive_template_across_large_edits(spark):
    # The template text and its edits are synthetic.
    words = " ".join(
        f"a{i} b{i} c{i} d{i} e{i} f{i} g{i} of the work" for i in range(40)
    ).split()
    with_insertion = " ".join(
        [*words[:200], *["filler"] * 47, "of the work", *["filler"] * 50, *words[200:]]
    )
    with_deletion = " ".join(words[:150] + words[230:])
    spans_per_doc = detect_spans(
        spark,
        [with_insertion, with_deletion, f"{with_insertion} {with_deletion}"],
        templates=[Template("long", " ".join(words))],
    )
    actual = [
        [(span["first_word"], span["last_word"], span["similarity"]) for span in spans]
        for spans in spans_per_doc
    ]
    assert actual == [
        [(0, 499, 0.8)],
        [(0, 319, 0.8)],
        [(0, 499, 0.8), (500, 819, 0.8)],
    ]


def test_distinguishes_similarly_worded_licenses(spark):
    cases = {
        "the GNU General Public License, version 2": {"gpl-2"},
        "the GNU Lesser General Public License, version 3": {"lgpl"},
        "the Apache License, Version 1.1": set(),
        "released under the BSD license": set(),
        "a lecture under the MIT dome": set(),
        " ".join(MIT_LICENSE_TEXT.split()[:12]): set(),
    }
    assert [
        {span["label"] for span in spans} for spans in detect_spans(spark, cases)
    ] == list(cases.values())


def test_matches_custom_templates(spark):
    ((span,),) = detect_spans(
        spark,
        ["This is FOR staff use only."],
        templates=[Template("staff", "for staff use only")],
    )
    assert (span["label"], span["first_word"], span["last_word"]) == ("staff", 2, 5)


@pytest.mark.parametrize("words", [2, licenses.MAX_GRAMS + 3])
def test_rejects_templates_too_short_to_match_or_too_long_to_broadcast(spark, words):
    with pytest.raises(ValueError):
        detect_spans(spark, [""], templates=[Template("odd", "word " * words)])


def test_empty_input(spark):
    assert detect_spans(spark, []) == []
