"""Arrow helpers for text batches within a task: size-bounded slicing and dictionary encoding of words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text a task processes at a time, to bound its memory. A longer text is never split.
SLICE_BYTES = 6 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose `sizes` total under `limit` plus one item. Empty input gives one slice."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts`, which must not contain nulls, into slices of about `limit` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `func` slice by slice. The first argument is the text, with nulls treated as empty."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        texts = columns[0].cast(pa.string()).fill_null("")
        extra_columns = columns[1:]
        return pa.concat_arrays(
            [
                func(texts[row_slice], *(column[row_slice] for column in extra_columns))
                for row_slice in slice_texts(texts)
            ]
        )

    return arrow_udf(apply_to_slices, return_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within `lists.flatten()`."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def as_lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_singleton_lists(values: pa.Array) -> pa.ListArray:
    """Wrap each value in a single-element list."""
    return as_lists(np.arange(len(values) + 1), values)


def interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays in order, taking from `true_values` where `mask` is set and from `false_values` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values.cast(false_values.type), false_values]).take(
        indices
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text i consists of `distinct[codes[starts[i]:starts[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Words":
        """Encode one list of words per text, dropping empty strings."""
        words = lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if non_empty.all() else words.filter(non_empty)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(non_empty)[list_offsets(lists)],
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        return cls.of(pc.ascii_split_whitespace(texts))

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text's words in order."""
        per_occurrence = per_word.take(self.codes)
        return as_lists(
            list_offsets(per_occurrence)[self.starts], per_occurrence.flatten()
        )

    def refine(self, subwords: "Words") -> "Words":
        """Re-tokenise the texts, replacing each distinct word with its `subwords`."""
        codes = self.expand(as_lists(subwords.starts, subwords.codes))
        return Words(subwords.distinct, codes.flatten().to_numpy(), list_offsets(codes))

    def once_per_text(self) -> "Words":
        """Deduplicate the words within each text."""
        keys = np.sort(parent_indices(self.starts) << 32 | self.codes)
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return Words(
            self.distinct,
            keys.astype(np.int32),
            np.searchsorted(keys, np.arange(len(self.starts)) << 32),
        )

    def sums(self, per_occurrence: np.ndarray) -> np.ndarray:
        """Sum values per text, given one integer for each element of `codes`."""
        return np.diff(sizes_to_offsets(per_occurrence)[self.starts])
