"""Tests for sequence packing: exactly-once token coverage, low padding and first-fit decreasing."""

from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from commitlake.llm import packing, queries, word_tokenizer
from commitlake.llm.corpus import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_records,
    generate_text,
)
from tests.support import collect_sorted_rows, collect_dicts, get_executed_plan


def encode_texts(texts, name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack(docs_df, **options):
    return packing.pack(docs_df, tokenizer_file(queries.PACKING_TOKENIZER), **options)


def check_sequence_lengths(pieces, records):
    """Assert that pieces cover documents and sequences without gaps or overlaps; return unpadded sequence lengths."""
    token_ids_by_doc = {
        doc_id: [*token_ids, 2]
        for (doc_id, _), token_ids in zip(
            records, encode_texts(text for _, text in records)
        )
    }
    coverage = {
        doc_id: np.zeros(len(token_ids), int)
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        token_ids, token_slice = token_ids_by_doc[piece["doc_id"]], slice(
            piece["start"], piece["start"] + piece["length"]
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            crc32(np.array(token_ids[token_slice], "<u4")),
            len(token_ids),
        )
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        coverage[piece["doc_id"]][token_slice] += 1
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for doc_id, _ in records:
        coverage[doc_id] -= 1
    assert not any(counts.any() for counts in coverage.values())
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tree_based_first_fit_matches_linear_search(sizes):
    bins = []
    for size in sorted(sizes, reverse=True):
        if all(sum(bin_items) + size > 20 for bin_items in bins):
            bins.append([])
        next(bin_items for bin_items in bins if sum(bin_items) + size <= 20).append(
            size
        )
    assert [
        [size for *_, size in bin_items]
        for bin_items in packing.first_fit_decreasing(sizes, 20, 0.5)
    ] == bins


def test_splits_poorly_fitting_items_to_avoid_padding():
    bins = packing.first_fit_decreasing([51] * 100, 100, 0.0)
    assert [sum(size for *_, size in bin_items) for bin_items in bins] == [100] * 51


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_tokenizer_matches_reference(monkeypatch, name):
    monkeypatch.setattr(word_tokenizer, "REMEMBERED_WORDS", 500)
    tokenizer = word_tokenizer.WordTokenizer(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [generate_text(1), "End. END,. ÉTÉ, ., a.b. <|ENDOFTEXT|>. IT'S."],
        [""],
        EDGE_CASE_TEXTS[3:],
    ):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_texts(
            texts, name
        )


def test_packs_sample_densely_without_splitting_short_documents(
    spark, sample_folder, sample_records
):
    pieces = collect_dicts(queries.packed_pieces(spark, sample_folder))
    lengths = check_sequence_lengths(pieces, sample_records)
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.99 * 4096
    assert all(
        piece["length"] == piece["doc_tokens"]
        for piece in pieces
        if piece["doc_tokens"] <= 4096
    )


def test_packs_edge_cases_across_multiple_groups(spark):
    records = make_edge_case_records() + [(7, "a repeated row")] * 300
    sequences_df = pack(make_documents(spark, records), length=100, group_bytes=30_000)
    pieces = collect_dicts(queries.piece_checksums(sequences_df))
    assert (
        get_executed_plan(sequences_df).partition("MapInArrow")[0].count("Exchange")
        == 1
    )
    assert max(check_sequence_lengths(pieces, records)) == 100
    assert (
        len({piece["sequence_id"] >> 32 for piece in pieces if piece["doc_id"] == 7})
        > 4
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(80)]
    )
    results = [
        collect_sorted_rows(
            pack(
                docs_df.repartition(num_partitions),
                length=128,
                group_bytes=5000,
                seed=seed,
            ),
            "sequence_id",
            "token_ids",
        )
        for num_partitions, seed in [(1, 0), (4, 0), (1, 1)]
    ]
    assert results[0] == results[1] != results[2]


@pytest.mark.parametrize(("words", "padding"), [(0, 0), (3, 0), (4, 11)])
def test_pads_sequence_unless_length_is_power_of_two(spark, words, padding):
    (sequence,) = collect_dicts(
        pack(make_documents(spark, [(1, "the " * words)]), length=16, pad_id=9)
    )
    assert (
        np.frombuffer(sequence["token_ids"], "<u4")[words:].tolist()
        == [2] + [9] * padding
    )


def test_empty_input(spark):
    assert pack(make_documents(spark, [])).count() == 0
