"""Token-level chat formatting, with a loss mask over the assistant's tokens.

A conversation is formatted as

    <s>[INST]user[/INST]Hello</s>[INST]assistant[/INST]Hi</s>

Roles and texts are encoded separately, and the reserved ids of the control strings are inserted
between them, so no token crosses a mask boundary. A control string inside a role or text is escaped
with a backslash after its first character, and backslashes are doubled. As a result, even decoded
content cannot be mistaken for template markup, and the escaping is fully reversible.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    first,
    flatten,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from commitlake.llm.arrays import as_lists, list_offsets, slice_texts
from commitlake.llm.bpe import make_corpus_encoder, decode
from commitlake.llm.corpus import text_or_empty
from commitlake.llm.merges import Vocabulary
from commitlake.operators.ordered import (
    following,
    with_running_columns,
    slice_hot_keys,
    sum_before,
)

PART_BYTES = 1 << 20

_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Template:
    """The control strings of a chat template. They take the first ids after the vocabulary, in field order."""

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        controls = astuple(self)
        first_chars = {control[:1] for control in controls}
        remaining_chars = "".join(control[1:] for control in controls)
        if min(map(len, controls)) < 2 or "\\" in "".join(controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if first_chars & set(remaining_chars) or sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError("control strings must not be able to overlap")

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in astuple(self)
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: Template = Template(),
    trained_roles: Sequence[str] = ("assistant",),
    train_on_turn_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to rows of `conv_id`, `part`, `is_last`, `input_ids` and `loss_mask`.

    The mask covers the texts of `trained_roles`, plus their end-of-turn ids if `train_on_turn_end` is set.
    A conversation is normally one row, part 0. Large ones are split every `part_bytes`, with each turn
    assigned to the part it starts in, so no row or task has to hold an arbitrarily long conversation.

    Turns are ordered by `turn` with nulls last, then by role and text; duplicate rows are preserved. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    role = coalesce("role", lit("")).alias("role")
    turns = turns.select(
        col("conv_id").cast("long"), "turn", role, text_or_empty().alias("text")
    )
    encode = make_corpus_encoder(turns, vocabulary)
    first_reserved_id = len(vocabulary.tokens)

    def encode_parts(
        segments: pa.Array, train_flags: pa.Array, is_first: pa.Array
    ) -> pa.Array:
        texts = segments.flatten()
        ids = pa.concat_arrays(
            [encode(texts[row_slice]) for row_slice in slice_texts(texts)]
        )
        return _assemble_ids_and_mask(
            ids, train_flags, is_first, first_reserved_id, train_on_turn_end
        )

    assembled = arrow_udf(
        encode_parts, "input_ids array<int>, loss_mask array<boolean>"
    ).asNondeterministic()(
        transform(
            flatten(transform("turns", lambda turn: array(turn.role, turn.text))),
            template.escape,
        ),
        transform("turns", lambda turn: turn.role.isin(*trained_roles)),
        col("part") == 0,
    )
    part_cols = ["conv_id", "part", "is_last"]
    return (
        _group_turns_into_parts(turns, part_bytes)
        .select(*part_cols, assembled.alias("assembled"))
        .select(*part_cols, "assembled.*")
    )


def _group_turns_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Aggregate the ordered `turns` of each part. They are shuffled as text, which is smaller than its token ids."""
    order_cols = ["unnumbered", "turn", "role", "text"]
    # Slices of a large conversation are joined by key, so wrap it in a struct to make the join null-safe.
    keyed = turns.withColumns(
        {"chat": struct("conv_id"), "unnumbered": col("turn").isNull()}
    )
    running_cols = {
        "at": sum_before("octet_length(role) + octet_length(text) + 4"),
        "successor": following("true"),
    }
    with_offsets = with_running_columns(
        slice_hot_keys(keyed, ["chat"], order_cols),
        ["chat"],
        order_cols,
        **running_cols,
    )
    return with_offsets.groupBy(
        "chat", expr(f"at div {part_bytes:d}").alias("part")
    ).agg(
        first("conv_id").alias("conv_id"),
        bool_or(col("successor").isNull()).alias("is_last"),
        sort_array(collect_list(struct("at", "role", "text"))).alias("turns"),
    )


def _assemble_ids_and_mask(
    segments: pa.ListArray,
    train_flags: pa.ListArray,
    is_first: pa.Array,
    first_reserved_id: int,
    train_on_turn_end: bool,
) -> pa.StructArray:
    """Build each part's input ids and loss mask from alternating role and text ids and a per-turn training flag."""
    segment_offsets = list_offsets(segments)
    turn_offsets = list_offsets(train_flags)
    # One row per turn, one column per control string: its insertion position, and whether to insert it.
    positions = np.column_stack(
        [
            segment_offsets[:-1:2],
            segment_offsets[:-1:2],
            segment_offsets[1::2],
            segment_offsets[2::2],
        ]
    )
    insert_mask = np.tile([False, True, True, True], (len(positions), 1))
    insert_mask[turn_offsets[:-1], 0] = is_first.to_numpy(zero_copy_only=False)
    ids = np.insert(
        segments.flatten().to_numpy(),
        positions[insert_mask],
        first_reserved_id + insert_mask.nonzero()[1],
    )

    _, _, text_starts, turn_ends = (
        positions + np.cumsum(insert_mask).reshape(insert_mask.shape)
    ).T
    is_trained = train_flags.flatten().to_numpy(zero_copy_only=False)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_starts[is_trained]] += 1
    mask_deltas[turn_ends[is_trained] - (0 if train_on_turn_end else 1)] -= 1
    loss_mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    part_offsets = np.concatenate([[0], turn_ends])[turn_offsets]
    return pa.StructArray.from_arrays(
        [as_lists(part_offsets, ids), as_lists(part_offsets, loss_mask)],
        ["input_ids", "loss_mask"],
    )


def decode_chats(
    formatted: DataFrame, vocabulary: Vocabulary, template: Template = Template()
) -> DataFrame:
    """Decode each formatted row into `text`, `turns` as (role, text) structs, and the unescaped `loss_text`."""
    vocabulary = vocabulary.with_reserved(astuple(template))
    loss_ids = F.filter("input_ids", lambda _, index: col("loss_mask")[index])
    decoded = formatted.select(
        "conv_id",
        "part",
        "is_last",
        decode(col("input_ids"), vocabulary).cast("string").alias("text"),
        template.unescape(decode(loss_ids, vocabulary).cast("string")).alias(
            "loss_text"
        ),
    )

    def parse_turn(turn: Column) -> Column:
        fields = split(
            turn, f"{re.escape(template.role_start)}|{re.escape(template.role_end)}"
        )
        return struct(
            template.unescape(fields[1]).alias("role"),
            template.unescape(fields[2]).alias("text"),
        )

    raw_turns = array_remove(split("text", re.escape(template.turn_end)), "")
    return decoded.withColumn("turns", transform(raw_turns, parse_turn))


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of `decode_chats` rows, to validate against the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline, and `loss_sha256` covers
    the text selected by the loss mask. Single-part conversations are hashed before the shuffle. Multi-part
    conversations are hashed incrementally, one part at a time.
    """
    transcript = concat_ws(
        "",
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
    )
    is_single_part = (col("part") == 0) & col("is_last")

    def hash_if_single_part(text: Column) -> Column:
        return when(is_single_part, sha2(text, 256)).otherwise(text)

    part_stats = parts.select(
        "conv_id",
        "part",
        is_single_part.alias("is_whole"),
        size("turns").alias("n_turns"),
        hash_if_single_part(transcript).alias("turns_sha256"),
        length("loss_text").alias("loss_chars"),
        hash_if_single_part(col("loss_text")).alias("loss_sha256"),
        length("text").alias("formatted_chars"),
    )
    sorted_parts = part_stats.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(_digest_batches, from_arrow_schema(_DIGESTS))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for rows in batched(
        (
            _digest(conv_parts)
            for _, conv_parts in groupby(parts, itemgetter("conv_id"))
        ),
        10_000,
    ):
        yield pa.RecordBatch.from_pylist(rows, _DIGESTS)


def _digest(parts: Iterator[dict]) -> dict:
    digests = {"turns_sha256": sha256(), "loss_sha256": sha256()}
    counts = Counter()
    for part in parts:
        if part["is_whole"]:
            return part
        counts.update(
            {name: part[name] for name in ("n_turns", "loss_chars", "formatted_chars")}
        )
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return (
        part
        | dict(counts)
        | {name: digest.hexdigest() for name, digest in digests.items()}
    )
