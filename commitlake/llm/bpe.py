"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Merges are applied to the distinct words of the corpus rather than to each text. Spark counts the words
and applies the merges per partition. The frequent words and their token ids form a size-bounded
*lexicon* that is shipped to every task, so texts are never shuffled. Each task encodes the rare
words missing from the lexicon in batches, with identical results.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, floor, log2, octet_length

from commitlake.llm.arrays import (
    Words,
    as_lists,
    sizes_to_offsets,
    interleave_by_mask,
    list_offsets,
    as_singleton_lists,
    slice_by_size,
    slice_texts,
    text_udf,
)
from commitlake.llm.corpus import text_or_empty
from commitlake.llm.merges import Vocabulary, apply_merges
from commitlake.sources.scratch import materialize, scratch_scope

# The GPT-2 pre-tokenization pattern, which splits a text into words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEXICON_BYTES = 10 << 20
# Approximate block size per task: bytes of words when applying merges, or number of ids when decoding.
MERGE_BLOCK_BYTES = 1 << 20

# Latin or Cyrillic letters with an optional leading space form a single word and need no splitting.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_bytes: int = LEXICON_BYTES
) -> DataFrame:
    """Return `doc_id` and the `token_ids` of the full text for every row, including duplicates and null ids.

    A null or empty text yields no token ids. Strings that look like special tokens are encoded as ordinary text.
    """
    return docs.select(
        "doc_id", _token_ids(docs, vocabulary, lexicon_bytes).alias("token_ids")
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array yields empty bytes; an out-of-vocabulary id is an error."""
    tokens = vocabulary.tokens
    return arrow_udf(lambda ids: _decode_ids(ids, tokens), "binary")(token_ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_bytes: int = LEXICON_BYTES
) -> DataFrame:
    """Return the rows of `encode` with the result of `decode` in `decoded`. Both run in the same Python worker."""
    tokens = vocabulary.tokens

    def with_decoded(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids, _decode_ids(ids, tokens)], ["token_ids", "decoded"]
        )

    encoded = _token_ids(docs, vocabulary, lexicon_bytes)
    result = arrow_udf(with_decoded, "token_ids array<int>, decoded binary")(encoded)
    return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")


def make_corpus_encoder(
    corpus: DataFrame, vocabulary: Vocabulary, lexicon_bytes: int = LEXICON_BYTES
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes any batch of texts in a task, with the frequent words of `corpus.text` cached."""
    lexicon_words, lexicon_ids = (
        column.combine_chunks()
        for column in _build_lexicon(corpus, vocabulary, lexicon_bytes).columns
    )
    pattern = word_pattern()

    def encode_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, pattern)
        # Look up the lexicon in the batch's words, so the hash table is built on the smaller side.
        batch_idx = pc.index_in(lexicon_words, words.distinct).fill_null(-1).to_numpy()
        lexicon_idx = np.full(len(words.distinct), -1)
        lexicon_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        rare_ids = _encode_words(words.distinct.filter(lexicon_idx < 0), vocabulary)
        return words.expand(
            interleave_by_mask(
                lexicon_idx >= 0,
                lexicon_ids.take(lexicon_idx[lexicon_idx >= 0]),
                rare_ids,
            )
        )

    return encode_batch


def _token_ids(docs: DataFrame, vocabulary: Vocabulary, lexicon_bytes: int) -> Column:
    # Mark the UDF nondeterministic, or Spark re-evaluates it for every reference to its result.
    return text_udf(
        make_corpus_encoder(docs, vocabulary, lexicon_bytes), "array<int>"
    ).asNondeterministic()("text")


@cache
def word_pattern() -> str:
    """Adapt `SPLIT_PATTERN` to tiktoken, which treats letters and numbers newer than its Unicode tables as symbols."""
    characters = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(0x110000))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = sorted(
        map(
            ord,
            set(characters)
            - set(encoding.decode(encoding.encode_ordinary(characters))),
        )
    )
    if not unsupported:
        return SPLIT_PATTERN
    ranges = "".join(
        f"{chr(run[0])}-{chr(run[-1])}"
        for run in np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
    )
    return "(?V1)" + regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{ranges}]]", SPLIT_PATTERN
    )


def split_words(texts: pa.Array, pattern: str) -> Words:
    """Split each text into matches of `word_pattern`. The regex runs once per distinct chunk, skipping plain words."""
    chunks = Words.of(_split_chunks(texts))
    is_plain = pc.match_substring_regex(chunks.distinct, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    matches = list(
        map(
            regex.compile(pattern).findall,
            chunks.distinct.filter(~is_plain).to_pylist(),
        )
    )
    words = interleave_by_mask(
        is_plain,
        as_singleton_lists(chunks.distinct.filter(is_plain)),
        pa.array(matches, pa.list_(pa.string())),
    )
    return chunks.refine(Words.of(words))


def _split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts at positions where the pattern is guaranteed to start a word.

    These are before a space not followed by whitespace, and between an ASCII letter and an ASCII non-letter.
    """
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    is_letter = (data | 0x20) - ord("a") < 26
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (data[spaces + 1] > ord(" ")) & ~np.isin(
        data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return as_lists(np.searchsorted(chunk_offsets, text_offsets), chunks)


def _build_lexicon(
    corpus: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> pa.Table:
    """Return the most frequent repeated words that fit in `max_bytes`, with their token ids."""
    spark = corpus.sparkSession
    with scratch_scope(spark):
        texts = corpus.select(text_or_empty().alias("text"))
        counts = texts.mapInArrow(
            partial(_count_words, word_pattern()), "word string, uses long"
        )
        repeated_words = (
            counts.groupBy("word").agg(F.sum("uses").alias("uses")).filter("uses > 1")
        )
        # Use eight frequency buckets per doubling, so at most a few hundred rows are collected.
        words = materialize(
            repeated_words.select("word", floor(8 * log2("uses")).alias("level"))
        )
        level_sizes = (
            words.groupBy("level")
            .agg(F.sum(octet_length("word")))
            .orderBy(desc("level"))
            .collect()
        )
        cumulative_bytes = np.cumsum([size for _, size in level_sizes])
        selected_levels = [
            level
            for (level, _), total in zip(level_sizes, cumulative_bytes)
            if total <= max_bytes
        ]
        num_partitions = (
            int(cumulative_bytes[: len(selected_levels)].max(initial=0))
            // (MERGE_BLOCK_BYTES // 2)
            + 1
        )
        selected_words = words.filter(col("level").isin(selected_levels)).repartition(
            num_partitions, "word"
        )
        return selected_words.select(
            "word",
            text_udf(lambda batch: _encode_words(batch, vocabulary), "array<int>")(
                "word"
            ),
        ).toArrow()


def _count_words(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            words = split_words(batch["text"][row_slice], pattern)
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    raw = words.cast(pa.binary())
    return pa.concat_arrays(
        [
            apply_merges(raw[row_slice].to_pylist(), vocabulary)
            for row_slice in slice_texts(raw, MERGE_BLOCK_BYTES)
        ]
    )


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = ids.fill_null([])
    blocks = (
        ids[row_slice]
        for row_slice in slice_by_size(np.diff(list_offsets(ids)), MERGE_BLOCK_BYTES)
    )
    parts = (
        as_lists(list_offsets(block), tokens.take(block.flatten())) for block in blocks
    )
    return pa.concat_arrays([pc.binary_join(part, b"") for part in parts])
