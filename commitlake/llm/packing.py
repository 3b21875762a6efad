"""Pack documents into fixed-length training sequences with little padding.

Documents are tokenised and split into chunks no longer than a sequence. A single shuffle randomly
assigns the chunks to groups of a few thousand, and each group is packed independently using first-fit
decreasing. Token ids are stored in a binary column as little-endian unsigned 32-bit integers, which
training code can read with `numpy.frombuffer(token_ids, "<u4")`.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length, substring
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest, xxh64_intdigest

from commitlake.llm.arrays import list_offsets, slice_texts
from commitlake.llm.corpus import ids_and_texts
from commitlake.llm.word_tokenizer import WordTokenizer
from commitlake.session import get_shuffle_partitions

SEQUENCE_TOKENS = 4096
END_ID = 2
PAD_ID = 0
MAX_PADDING = 0.005
GROUP_BYTES = 8 << 20
TOKEN_DTYPE = np.dtype("<u4")
# Per-row overhead added when sizing groups, so that empty documents cannot produce an oversized group.
ROW_BYTES = 64
# Bytes of text a task tokenises at a time. Words are cached, so a larger value would only use more memory.
TOKENISED_BYTES = 2 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "draw": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_CHUNK_LOCATION_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_CHUNK_LOCATION_TYPE),
    }
)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
    max_padding: float = MAX_PADDING,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per packed sequence: a unique `sequence_id`, `n_tokens`, padded `token_ids` and `pieces`.

    Each document is encoded with the `tokenizers` file and terminated with `end_id`. For each chunk,
    `pieces` records its `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    and its `offset` in the sequence. Every token belongs to exactly one chunk. Sequences are padded
    to `length` unless `n_tokens` is a power of two.

    Null or empty text encodes to just `end_id`. Very long documents are spread across many groups.
    Duplicate rows are packed once per occurrence, and null ids are passed through.
    """
    docs = ids_and_texts(docs)
    total_bytes = docs.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    chunks = docs.mapInArrow(
        partial(_tokenise_and_chunk, definition, length, end_id, seed),
        from_arrow_schema(_CHUNK_SCHEMA),
    )

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        return _pack_group(key[0].as_py(), group, length, pad_id, max_padding)

    # Partition directly by group id to avoid skew: hashing would give some tasks several times as many groups.
    num_groups = ceil(total_bytes / group_bytes)
    with_group = chunks.withColumn("group", (col("draw") % num_groups).cast("int"))
    partitioned = with_group.repartitionById(
        min(num_groups, get_shuffle_partitions(docs.sparkSession)), "group"
    )
    return partitioned.groupBy("group").applyInArrow(
        pack_group, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its `sequence_id` and its slice of `token_ids`."""
    chunk_tokens = substring(
        "token_ids",
        col("offset") * TOKEN_DTYPE.itemsize + 1,
        col("length") * TOKEN_DTYPE.itemsize,
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).withColumn(
        "token_ids", chunk_tokens
    )


class Bins:
    """Bins indexed by a tournament tree, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << (num_bins - 1).bit_length()
        self._room = (
            [0] * self._leaves + [capacity] * num_bins + [0] * (self._leaves - num_bins)
        )
        for node in reversed(range(1, self._leaves)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    @property
    def most_room(self) -> int:
        return self._room[1]

    def fill_first(self, size: int) -> int:
        """Allocate `size` in the first bin that fits it and return the bin index. Requires `size <= most_room`."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        remaining[node] -= size
        bin_index = node - self._leaves
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int, max_padding: float
) -> list[list[tuple[int, int, int]]]:
    """Pack items and return each non-empty bin's contents as (item index, offset within the item, size) tuples.

    The bin count is capped at the number that leaves a `max_padding` fraction of capacity unused, rounded up.
    An item that fits in no bin is split across the largest gaps, which is rarely needed when sizes vary.
    """
    num_bins = max(
        1, min(len(sizes), ceil(sum(sizes) / (capacity * (1 - max_padding))))
    )
    bins = Bins(num_bins, capacity)
    contents = [[] for _ in range(num_bins)]
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        start = 0
        while start < sizes[item]:
            size = min(sizes[item] - start, bins.most_room)
            contents[bins.fill_first(size)].append((item, start, size))
            start += size
    return [bin_items for bin_items in contents if bin_items]


def _pack_group(
    group_id: int, group: pa.Table, length: int, pad_id: int, max_padding: float
) -> pa.Table:
    """Pack one group into sequences. Chunks are sorted first so the output is deterministic across task retries."""
    chunks = group.sort_by(
        [(name, "ascending") for name in _CHUNK_SCHEMA.names]
    ).to_pylist()
    chunk_tokens = [np.frombuffer(chunk["token_ids"], TOKEN_DTYPE) for chunk in chunks]
    rows = []
    for bin_index, bin_items in enumerate(
        first_fit_decreasing([len(ids) for ids in chunk_tokens], length, max_padding)
    ):
        sequence = np.full(length, pad_id, TOKEN_DTYPE)
        locations = []
        num_tokens = 0
        for chunk_index, start, size in bin_items:
            sequence[num_tokens : num_tokens + size] = chunk_tokens[chunk_index][
                start : start + size
            ]
            chunk = chunks[chunk_index]
            locations.append(
                (
                    chunk["doc_id"],
                    chunk["start"] + start,
                    size,
                    chunk["doc_tokens"],
                    num_tokens,
                )
            )
            num_tokens += size
        padded = sequence[:num_tokens] if num_tokens.bit_count() == 1 else sequence
        rows.append(
            (group_id << 32 | bin_index, num_tokens, padded.tobytes(), locations)
        )
    return pa.table(list(zip(*rows)), _SEQUENCE_SCHEMA)


def _tokenise_and_chunk(
    definition: str,
    length: int,
    end_id: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise and chunk a partition. Each chunk gets a pseudorandom shuffle key (`draw`), stable across retries."""
    tokenizer = WordTokenizer(definition)
    eos = np.array([end_id], TOKEN_DTYPE)
    occurrences = Counter()
    for batch in batches:
        for row_slice in slice_texts(batch["text"], TOKENISED_BYTES):
            encoded = tokenizer.encode(batch["text"][row_slice])
            ids_per_text = np.split(
                encoded.flatten().to_numpy(), list_offsets(encoded)[1:-1]
            )
            rows = []
            for doc_id, text_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), ids_per_text
            ):
                token_ids = np.concatenate([text_ids, eos], dtype=TOKEN_DTYPE)
                doc_hash = xxh64_intdigest(
                    token_ids, xxh64_intdigest(str(doc_id).encode(), seed)
                )
                occurrences[doc_hash] += 1
                for start in range(0, len(token_ids), length):
                    shuffle_key = xxh32_intdigest(
                        f"{doc_hash} {occurrences[doc_hash]} {start}".encode()
                    )
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(token_ids),
                            shuffle_key,
                            token_ids[start : start + length].tobytes(),
                        )
                    )
            if rows:
                yield pa.record_batch(list(zip(*rows)), _CHUNK_SCHEMA)
        pa.default_memory_pool().release_unused()
