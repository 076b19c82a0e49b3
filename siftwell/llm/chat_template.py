r"""A lossless chat template, with a loss mask that selects the assistant's text.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

A control string inside a message is escaped with a backslash after its first character, as in
``[\INST]``. If it already has backslashes there, one more is added. All other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from siftwell.llm.batches import iter_text_slices
from siftwell.llm.reply_trees import select_best_paths

MAX_TURNS_PER_PART = 1_024

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
# Opening and closing markers for each role. Any other role name is written between the first two CUSTOM_ROLE_MARKERS.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[REPLY]", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _control_start_pattern() -> str:
    """Build a regex that matches the first character of an escaped or unescaped control string."""
    return "|".join(
        rf"{re.escape(char)}(?=\\*+(?:{_regex_alternation(s[1:] for s in CONTROL_STRINGS if s[0] == char)}))"
        for char in sorted({s[0] for s in CONTROL_STRINGS})
    )


def escape_control_strings(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, f"({_control_start_pattern()})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape_control_strings`."""
    return regexp_replace(text, rf"({_control_start_pattern()})\\", "$1")


def _role_marker(role: Column, marker_idx: int, default: Column) -> Column:
    return coalesce(
        *(when(role == name, pair[marker_idx]) for name, pair in ROLE_MARKERS.items()),
        default,
    )


def format_paths(paths: DataFrame, part_turns: int = MAX_TURNS_PER_PART) -> DataFrame:
    """Render each path from :func:`select_best_paths` as ``formatted`` text with ``loss_spans``.

    Each row holds at most ``part_turns`` turns, so a task can handle a path of any length. Longer
    paths are split into ``n_parts`` rows, which form the conversation when concatenated in ``part``
    order (1-based). Each span gives the ``start`` and ``end`` of an assistant message as 0-based
    code point offsets into that row's text. A null role or text is rendered as an empty string.
    """
    path_cols = ("conv_id", "branch", "branch_score")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    custom_header = concat(
        lit(CUSTOM_ROLE_MARKERS[0]),
        escape_control_strings(role),
        lit(CUSTOM_ROLE_MARKERS[1]),
    )
    turns_df = paths.select(
        *path_cols,
        ceil(col("turn") / part_turns).alias("part"),
        ceil(col("n_turns") / part_turns).alias("n_parts"),
        "turn",
        (role == TRAINED_ROLE).alias("trained"),
        _role_marker(role, 0, custom_header).alias("opening"),
        escape_control_strings(text).alias("body"),
        _role_marker(role, 1, lit(CUSTOM_ROLE_MARKERS[2])).alias("closing"),
    )
    rendered = concat("opening", "body", "closing")
    bos = when(col("part") == 1, BOS_TOKEN).otherwise("")
    window = Window.partitionBy("conv_id", "branch", "part").orderBy("turn")
    spans_df = turns_df.withColumn(
        "end", length(bos) + F.sum(length(rendered)).over(window) - length("closing")
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("turn", rendered.alias("written"))))
    return spans_df.groupBy(*path_cols, "part", "n_parts").agg(
        concat(bos, array_join(sorted_turns["written"], "")).alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )


def format_conversations(
    messages: DataFrame, n_branches: int = 1, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Format the top ``n_branches`` paths of each reply tree as separate conversations."""
    return format_paths(select_best_paths(messages, n_branches), part_turns)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation, or one part of it, into the ``role`` and ``text`` of each turn."""
    opening_pattern = _regex_alternation(
        [*(opening for opening, _ in ROLE_MARKERS.values()), CUSTOM_ROLE_MARKERS[0]]
    )
    control_pattern = _regex_alternation(CONTROL_STRINGS)

    def parse_turn(turn: Column) -> Column:
        segments = split(turn, control_pattern)
        builtin_roles = (
            when(turn.startswith(opening), role)
            for role, (opening, _) in ROLE_MARKERS.items()
        )
        role = coalesce(*builtin_roles, unescape(segments[1]))
        return struct(
            role.alias("role"), unescape(element_at(segments, -2)).alias("text")
        )

    return transform(
        array_remove(split(formatted, f"(?={opening_pattern})"), BOS_TOKEN), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""

    # Use a UDF because the built-in substring rescans from the start for every span, which is too slow on long threads.
    def slice_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_batch, span_batch in batches:
            for row_slice, texts in iter_text_slices(text_batch):
                pairs = zip(texts.to_pylist(), span_batch[row_slice].to_pylist())
                span_texts = [
                    [text[span["start"] : span["end"]] for span in spans or ()]
                    for text, spans in pairs
                ]
                yield pa.array(span_texts, pa.list_(pa.string()))

    return transform(
        arrow_udf(slice_spans, "array<string>")(formatted, loss_spans), unescape
    )
