import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loanloom.frames import create_small_df
from loanloom.llm.chat import ChatTemplate, format_chats, parse_turns
from loanloom.llm.queries import chat_digests
from tests.llm.corpora import physical_plan, uses_python_udf, with_clashing_columns

# All chat turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = (
    *TEMPLATE.control_strings,
    "&",
    "#",
    "&#60;",
    "&#38;",
    "60;",
    "<",
    "|>",
    "\n",
    "😀",
    "x",
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(serialized_turns), len(loss_text), sha256(loss_text)


def assert_digests_match(turns_df):
    rows = sorted(turns_df.select("conv_id", "turn", "role", "text").collect())
    expected = {
        conv_id: reference_digests([row[2:] for row in conv_rows])
        for conv_id, conv_rows in groupby(rows, key=lambda row: row.conv_id)
    }
    assert {
        row.conv_id: row[1:5] for row in chat_digests(turns_df).collect()
    } == expected


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "né"),
        (1, 0, "user", "</s>?"),
        (1, 1, "assistant", "ok"),
    ]
    chat = format_chats(create_small_df(spark, rows, TURN_SCHEMA)).first()
    assert chat.text == (
        "<|im_start|>user\n&#60;/s>?<|im_end|>\n<|im_start|>assistant\nok<|im_sep|>né<|im_end|>\n"
    )
    assert chat.n_messages == 2
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "ok",
        "né",
    ]


def test_adversarial_text_and_long_conversations_round_trip(spark):
    rng = random.Random(3)
    roles = ("user", "assistant", "assistant", "to\nol<|im_end|>")
    rows = [
        (
            conv_id,
            turn_index,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))),
        )
        for conv_id, n_turns in enumerate([1, 2, 128, 129, 3000, *[7] * 40])
        for turn_index in range(n_turns)
    ]
    turns_df = create_small_df(
        spark, [*rows, (99, 0, "assistant", "long [INST] " * 100_000)], TURN_SCHEMA
    )
    assert_digests_match(turns_df)
    for chat in format_chats(turns_df).collect():
        assert not any(token in chat.text for token in TEMPLATE.reserved)
        assert (
            chat.text.count(TEMPLATE.start)
            == chat.text.count(TEMPLATE.end)
            == chat.n_messages
        )


def test_stored_conversation_digests_use_one_shuffle_and_no_python_udf(spark, data_dir):
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    assert_digests_match(turns_df)
    assert not uses_python_udf(chat_digests(turns_df))
    assert physical_plan(chat_digests(turns_df)).count("Exchange") == 1


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    chats_df = format_chats(
        with_clashing_columns(create_small_df(spark, rows, TURN_SCHEMA))
    )
    ((conv_id, turns),) = chats_df.select(
        "conv_id", parse_turns(F.col("text"))
    ).collect()
    assert conv_id is None
    assert turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert chat_digests(create_small_df(spark, [], TURN_SCHEMA)).count() == 0


def test_splits_conversation_by_turns_per_row(spark):
    turns_df = create_small_df(
        spark, [(1, i, "user", str(i)) for i in range(5)], TURN_SCHEMA
    )
    parts_df = format_chats(turns_df, turns_per_row=2).select(
        "part", parse_turns(F.col("text")).text
    )
    assert sorted(parts_df.collect()) == [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4"])]


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(start="### ")
