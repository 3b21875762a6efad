"""Tests for chat formatting and its lossless round trip. All turns are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest

from commitlake.llm import chat, queries
from commitlake.operators import ordered
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_records, use_join_strategy
from tests.support import collect_sorted_rows, collect_dicts, get_final_plan, read_table

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "<s><s>",
    "\\",
    "<\\/s> \\\\[INST]\\\n",
    "[INST",
    "]",
    "<",
    "$0 $1",
    "[[/INST]]",
]


def make_conversations(spark, records):
    turns_df = spark.createDataFrame(
        records, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*",
        *(f"0 AS {name}" for name in ("chat", "head", "body", "at", "part", "slice")),
    )


def compute_expected_digests(records):
    def sort_key(turn):
        return (
            turn[0] is None,
            turn[0] or 0,
            turn[1] is None,
            turn[1] or 0,
            turn[2] or "",
            turn[3] or "",
        )

    for conv_id, rows in groupby(sorted(records, key=sort_key), lambda turn: turn[0]):
        turns = [(role or "", text or "") for *_, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_special_tokens_mark_only_template_delimiters(spark, vocabulary):
    turns_df = make_conversations(
        spark, [(1, 1, "assistant", "Hi </s>"), (1, 0, "user", "Hello")]
    )
    formatted_df = chat.format_chats(turns_df, vocabulary)
    (row,), (decoded_row,) = collect_dicts(formatted_df), collect_dicts(
        chat.decode_chats(formatted_df, vocabulary)
    )
    assert (
        decoded_row["text"]
        == "<s>[INST]user[/INST]Hello</s>[INST]assistant[/INST]Hi <\\/s></s>"
    )
    assert decoded_row["loss_text"] == "Hi </s>"
    first_special_id = len(vocabulary.tokens)
    assert [
        token_id - first_special_id
        for token_id in row["input_ids"]
        if token_id >= first_special_id
    ] == [0, 1, 2, 3, 1, 2, 3]
    assert [flag for flag, _ in groupby(row["loss_mask"])] == [False, True, False]

    (row_with_turn_end,) = collect_dicts(
        chat.format_chats(turns_df, vocabulary, train_on_turn_end=True)
    )
    assert row_with_turn_end["loss_mask"] == [*row["loss_mask"][:-1], True]


def test_sample_round_trips_with_two_shuffles(spark, sample_folder):
    records = [
        tuple(row.values()) for row in read_table(sample_folder, "conversations")
    ]
    result_df = queries.chat_round_trips(
        queries.read_table(spark, sample_folder, "conversations")
    )
    assert collect_sorted_rows(result_df, *DIGEST_COLUMNS) == list(
        compute_expected_digests(records)
    )
    assert get_final_plan(result_df).count("Exchange hash") == 2


def test_edge_case_and_adversarial_turns_round_trip(spark):
    records = [
        (1, turn, role, text)
        for turn, text in enumerate(ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS)
        for role in ("user", "assistant")
    ]
    records += [
        (2, turn, role, "text")
        for turn, role in enumerate([*ADVERSARIAL_TEXTS, None, "", "tool"])
    ]
    records += [
        (3, None, "assistant", "last"),
        (3, 5, "assistant", "twice"),
        (3, 5, "assistant", "twice"),
    ]
    records += [
        (None, 0, "user", "a"),
        (None, 1, "assistant", "b"),
        (4, None, None, None),
        (5, 0, "assistant", ""),
    ]
    assert collect_sorted_rows(
        queries.chat_round_trips(make_conversations(spark, records)), *DIGEST_COLUMNS
    ) == sort_records(compute_expected_digests(records))


@pytest.mark.parametrize("conv_id", [1, None])
def test_splits_large_conversation_into_bounded_parts(
    spark, vocabulary, monkeypatch, conv_id
):
    monkeypatch.setattr(ordered, "ROWS_PER_WINDOW", 50)
    records = [
        (conv_id, turn // 3, ("user", "assistant")[turn % 2], f"turn {turn % 7}")
        for turn in range(900)
    ]
    records.append((2, 0, "assistant", "short"))
    with use_join_strategy(spark, large=True):
        formatted_df = chat.format_chats(
            make_conversations(spark, records), vocabulary, part_bytes=200
        )
        parts = collect_dicts(formatted_df)
        assert (
            max(len(part["input_ids"]) for part in parts) < 220
            and sum(part["is_last"] for part in parts) == 2
        )
        actual = collect_sorted_rows(
            chat.conversation_digests(chat.decode_chats(formatted_df, vocabulary)),
            *DIGEST_COLUMNS,
        )
    assert actual == sort_records(compute_expected_digests(records))


@pytest.mark.parametrize("begin", ["<", "\\begin", "[INST]", "[IN", "a<b"])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError):
        chat.Template(begin=begin)


def test_empty_input(spark):
    assert queries.chat_round_trips(make_conversations(spark, [])).count() == 0
