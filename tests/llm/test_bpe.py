"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from commitlake.llm import bpe, queries
from commitlake.llm.corpus import tokenizer_file
from commitlake.llm.merges import read_vocabulary, apply_merges, build_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_records,
    make_edge_case_records,
)
from tests.support import collect_sorted_rows, get_executed_plan

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"  \n\t\x1c\x85  　'stdmaé漢1²!😀", "'ll", "aaa", " the"])
).map("".join)


def load_reference_encoder(name):
    lines = Path(tokenizer_file(name)).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return load_reference_encoder(queries.BYTE_RANKS)


def encode_with_merge_replay(texts, vocabulary):
    words = bpe.split_words(pa.array(texts, pa.string()), bpe.word_pattern())
    return words.expand(
        apply_merges(words.distinct.cast(pa.binary()).to_pylist(), vocabulary)
    ).to_pylist()


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_merge_replay_matches_tiktoken(vocabulary, expected_ids, texts):
    assert encode_with_merge_replay(texts, vocabulary) == list(map(expected_ids, texts))


def test_code_point_classification_matches_tiktoken(vocabulary, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert [
        text
        for text, ids in zip(texts, encode_with_merge_replay(texts, vocabulary))
        if ids != expected_ids(text)
    ] == []


def test_alternate_vocabulary_matches_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    texts = EDGE_CASE_TEXTS[1:]
    assert encode_with_merge_replay(
        texts, read_vocabulary(tokenizer_file(name))
    ) == list(map(load_reference_encoder(name), texts))


def test_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        build_vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_sample_round_trips_with_single_udf_evaluation(
    spark, sample_folder, sample_records, expected_ids
):
    def compute_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = queries.token_round_trips(spark, sample_folder)
    assert collect_sorted_rows(result_df) == sorted(
        compute_expected_row(*record) for record in sample_records
    )
    assert (
        get_executed_plan(result_df).count("ArrowEvalPython")
        == get_executed_plan(result_df).count("on_slices(")
        == 1
    )


@pytest.mark.parametrize("lexicon_bytes", [0, 300, bpe.LEXICON_BYTES])
def test_edge_cases_round_trip_for_any_lexicon_size(
    spark, vocabulary, expected_ids, lexicon_bytes
):
    encoded_df = bpe.encode(
        make_documents(spark, make_edge_case_records()), vocabulary, lexicon_bytes
    )
    actual = collect_sorted_rows(
        encoded_df.withColumn("decoded", bpe.decode(encoded_df.token_ids, vocabulary))
    )
    assert actual == sort_records(
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_records()
    )


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_yields_no_tokens(spark, vocabulary, records):
    assert collect_sorted_rows(
        bpe.encode(make_documents(spark, records), vocabulary)
    ) == [(doc_id, []) for doc_id, _ in records]
