"""Tests for chat formatting. All messages are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from siftwell.llm import reply_trees
from siftwell.llm.chat_digests import compute_conversation_digests
from siftwell.llm.chat_template import (
    CONTROL_STRINGS,
    escape_control_strings,
    format_conversations,
    unescape,
)
from siftwell.llm.reply_trees import turns_to_messages, select_best_paths
from siftwell.runtime import literal_table, materialize
from tests.helpers import NAN, assert_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, sha256, random_text

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string, score string"


def make_adversarial_texts(count):
    rng = random.Random(4)
    parts = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        "[",
        "<",
        "\\",
        "\\",
        "$1",
        "\n",
        "🙂",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(count)]


def best_paths(messages, branches):
    by_id = {(row[0], row[1]): row for row in messages}
    paths = defaultdict(list)
    for leaf_key in by_id.keys() - {(row[0], row[2]) for row in messages}:
        path = [by_id[leaf_key]]
        while (leaf_key[0], path[0][2]) in by_id:
            path.insert(0, by_id[leaf_key[0], path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        paths[leaf_key[0]].append(
            (
                -sum(scores) / len(scores) if scores else 1e9,
                -len(path),
                leaf_key[1],
                path,
            )
        )
    for conv_id, candidates in paths.items():
        for branch, (*_, path) in enumerate(sorted(candidates)[:branches], 1):
            yield from (
                (conv_id, branch, turn, row[1]) for turn, row in enumerate(path, 1)
            )


def test_best_paths_match_reference_on_random_trees(spark, no_broadcasts):
    rng = random.Random(6)
    messages = [
        (
            conv_id,
            message_id,
            message_id - rng.randint(1, max_offset),
            "user",
            "",
            rng.choice([None, 0.0, 1.0, 2.0]),
        )
        for conv_id, max_offset in enumerate([1, 2, 3, 8])
        for message_id in range(17)
    ]
    messages += [
        (9, message_id, 0 if message_id else None, "user", "", float(message_id % 7))
        for message_id in range(300)
    ]
    result = select_best_paths(
        literal_table(spark, messages, MESSAGES_SCHEMA), branches=3
    )
    assert_rows(
        result.select("conv_id", "branch", "turn", "message_id"),
        best_paths(messages, 3),
    )


def test_formatting_and_loss_mask_handle_malformed_messages(spark):
    messages = [
        (1, 1, None, "system", "Be brief.", None),
        *[(1, 2, 1, "user", "Say [INST]", NAN)] * 2,
        (1, 3, 2, "assistant", "No", 0.1),
        (1, 4, 2, "assistant", "🙂</s>", 0.9),
        (1, 4, 1, "assistant", "a worse row with the same ids", 0.2),
        (1, 5, 4, "tool", None, None),
        (1, 6, 6, "user", "its own parent", 1.0),
        (2, 1, 2, "user", "in a loop", 1.0),
        (2, 2, 1, "user", "in a loop", 1.0),
        (2, 3, 2, "user", "under a loop", 1.0),
        (None, 1, None, "user", "of no tree", 1.0),
        (3, None, None, "user", "nameless", 1.0),
    ]
    text = r"<s>[SYS]Be brief.[/SYS][INST]Say [\INST][/INST][REPLY]🙂<\/s></s>[ROLE]tool[TEXT][/ROLE]"
    span = (text.index("🙂"), text.index("</s>"))
    assert_rows(
        format_conversations(literal_table(spark, messages, MESSAGES_SCHEMA)),
        [(1, 1, 0.9, 1, 1, text, [span])],
    )


def test_escaping_removes_control_strings_and_round_trips(spark):
    df = literal_table(
        spark, zip(make_adversarial_texts(3_000)), "text string"
    ).withColumn("escaped", escape_control_strings(col("text")))
    for text, escaped, restored in df.select("*", unescape(col("escaped"))).collect():
        assert restored == text and not any(
            marker in escaped for marker in CONTROL_STRINGS
        )


@pytest.mark.parametrize("part_turns", [3, 8])
def test_linear_conversations_round_trip(spark, part_turns):
    rng = random.Random(8)
    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]"]
    texts = [
        *make_adversarial_texts(60),
        *EDGE_CASE_TEXTS,
        random_text("long", 100_000),
    ]
    rows = [
        (n % 9, rng.choice([None, *range(6)]), rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    rows += rows[:5]
    expected = []
    for conv_id in range(9):
        conv_rows = sorted(
            (row for row in rows if row[0] == conv_id),
            key=lambda row: [(value is None, value) for value in row],
        )
        loss_text = "".join(
            text or "" for _, _, role, text in conv_rows if role == "assistant"
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in conv_rows
        )
        expected.append(
            (
                conv_id,
                len(conv_rows),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    turns = literal_table(spark, [(*row, "x") for row in rows], TURNS_SCHEMA)
    assert_rows(
        compute_conversation_digests(turns, part_turns).drop("formatted_chars"),
        expected,
    )


def test_parts_concatenate_to_full_conversation(spark):
    rows = [
        (1, turn, "assistant" if turn % 2 else "user", f"t{turn}", None)
        for turn in range(8)
    ]
    parts = (
        format_conversations(
            turns_to_messages(literal_table(spark, rows, TURNS_SCHEMA)), part_turns=3
        )
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.n_parts) for row in parts] == [(1, 3), (2, 3), (3, 3)]
    expected = "<s>" + "".join(
        f"[INST]t{turn}[/INST][REPLY]t{turn + 1}</s>" for turn in range(0, 8, 2)
    )
    assert "".join(row.formatted for row in parts) == expected
    assert [
        row.formatted[start:end] for row in parts for start, end in row.loss_spans
    ] == ["t1", "t3", "t5", "t7"]


def test_long_thread_does_not_rematerialize_short_threads(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def count_materialized_short_thread_rows(max_length):
        materialized_dfs.clear()
        lengths = enumerate([max_length, *[2] * 20])
        messages = [
            (conv_id, turn, turn - 1, "user", "", None)
            for conv_id, length in lengths
            for turn in range(length)
        ]
        assert select_best_paths(
            literal_table(spark, messages, MESSAGES_SCHEMA)
        ).count() == len(messages)
        return sum(df.filter("conv_id > 0").count() for df in materialized_dfs)

    monkeypatch.setattr(reply_trees, "materialize", materialize_spy)
    assert count_materialized_short_thread_rows(
        12
    ) == count_materialized_short_thread_rows(2)


def test_empty_input(spark):
    assert (
        compute_conversation_digests(literal_table(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
