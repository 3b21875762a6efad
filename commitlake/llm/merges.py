"""Byte-level BPE vocabularies and batched application of their merge rules."""

from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from commitlake.llm.arrays import as_lists, sizes_to_offsets

# Sentinel for word boundaries and for positions that have been merged into their left neighbour.
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token id to bytes, single byte to token id, and token pair to merged id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: dict[tuple[int, int], int]

    def with_reserved(self, special_tokens: Sequence[str]) -> "Vocabulary":
        """Return a copy with `special_tokens` appended. Their ids can be decoded, but encoding never produces them."""
        return replace(
            self,
            tokens=pa.concat_arrays(
                [self.tokens, pa.array(special_tokens, pa.binary())]
            ),
        )


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file in which each line holds a base64-encoded token and its rank (the token id)."""
    lines = Path(path).read_bytes().splitlines()
    return build_vocabulary(
        {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
    )


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Recover the merge rules from `ranks` by applying lower-ranked merges to each token until two parts remain.

    Every trained vocabulary reduces this way; any other is rejected. A merge therefore never creates a
    lower-ranked pair, so applying merges in rank order is equivalent to always merging a word's lowest-ranked pair.
    """
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, pos = min(
                (ranks.get(left + right, rank), pos)
                for pos, (left, right) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(f"no merges of lower rank lead to the token {token!r}")
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return Vocabulary(
        pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        ),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        dict(sorted(merges.items(), key=lambda merge: merge[1])),
    )


def apply_merges(words: Sequence[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges and return the token ids of each word.

    All words share one doubly linked list of tokens. An inverted index maps each merged id to the
    positions of its pair. Each merge visits only those positions, from left to right, and indexes
    the two new pairs it forms with its neighbours. Positions invalidated by an earlier merge are
    skipped. Runtime is linear in the number of bytes, regardless of word length.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    word_boundaries = sizes_to_offsets(sizes + 1)
    initial_ids = np.insert(
        vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)],
        sizes_to_offsets(sizes),
        _NONE,
    )
    tokens = array("i", initial_ids.tobytes())
    prev_pos, next_pos = (
        array("i", (np.arange(len(tokens), dtype=np.int32) + step).tobytes())
        for step in (-1, 1)
    )
    get_merged_id = vocabulary.merges.get
    positions = _index_pairs(initial_ids, vocabulary)

    for (first_id, second_id), merged_id in vocabulary.merges.items():
        for pos in sorted(positions.pop(merged_id, ())):
            if (
                tokens[pos] != first_id
                or tokens[second_pos := next_pos[pos]] != second_id
            ):
                continue
            left, right = prev_pos[pos], next_pos[second_pos]
            tokens[pos], tokens[second_pos] = merged_id, _NONE
            next_pos[pos], prev_pos[right] = right, pos
            if (candidate_id := get_merged_id((tokens[left], merged_id))) is not None:
                positions[candidate_id].append(left)
            if (candidate_id := get_merged_id((merged_id, tokens[right]))) is not None:
                positions[candidate_id].append(pos)

    ids = np.frombuffer(tokens, np.int32)
    return as_lists(sizes_to_offsets(ids != _NONE)[word_boundaries], ids[ids != _NONE])


def _index_pairs(tokens: np.ndarray, vocabulary: Vocabulary) -> dict[int, array]:
    """Return the positions of all mergeable adjacent pairs, keyed by merged token id."""
    order = np.argsort((tokens[:-1].astype(np.int64) << 32) + tokens[1:]).astype(
        np.int32
    )
    group_boundaries = (
        np.flatnonzero(np.diff(tokens[order]) | np.diff(tokens[order + 1])) + 1
    )
    positions = defaultdict(partial(array, "i"))
    for pair_positions in np.split(order, group_boundaries) if len(order) else ():
        merged_id = vocabulary.merges.get(
            (int(tokens[pair_positions[0]]), int(tokens[pair_positions[0] + 1]))
        )
        if merged_id is not None:
            positions[merged_id].frombytes(pair_positions.tobytes())
    return positions
