"""Select conversations from reply trees.

Paths are traversed by pointer jumping: each self-join doubles the jump distance, so a thread of n
replies takes log2(n) joins. Each join's jump table is retained. Once the leaves are ranked, the same
tables are used to expand only the selected paths into messages.

The joins shuffle ids and scores, never text. A tree drops out once the jump distance covers it, so
one very long thread does not increase the storage or shuffle cost of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
    zeroifnull,
)

from siftwell.functions.columns import nan_to_null
from siftwell.operators.joins import lookup_join, lookup_join_materialized
from siftwell.operators.ordering import top_n_per_group, with_position
from siftwell.operators.reshape import union_all
from siftwell.runtime import materialize

_MESSAGE_KEY = ["conv_id", "message_id"]
_SUM_COLUMNS = ("n_turns", "n_scores", "score_sum")
# A path that has not reached a root after tree_size steps contains a cycle.
_UNROOTED_CONDITION = "above IS NOT NULL AND n_turns < tree_size"


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Rows with the same turn are ordered by role and
    text, nulls last. Ids are assigned globally over evenly sized partitions, regardless of conversation
    length. The parent of a first turn is therefore outside its conversation, which makes that turn a root.
    """
    columns = ("conv_id", "turn", "role", "text")
    numbered = with_position(
        turns.select(*columns), list(map(asc_nulls_last, columns)), "message_id"
    ).drop("turn")
    return numbered.withColumns(
        {"parent_id": col("message_id") - 1, "score": lit(None).cast("double")}
    )


def _deduplicate_messages(messages: DataFrame, *content: str) -> DataFrame:
    """Keep the highest-scoring row per message, breaking ties by parent id and then the ``content`` columns."""
    score = nan_to_null(col("score").cast("double")).alias("score")
    valid_messages = messages.select(
        *_MESSAGE_KEY, "parent_id", score, *content
    ).dropna(subset=_MESSAGE_KEY)
    order = [desc_nulls_last("score"), "parent_id", *content]
    return top_n_per_group(valid_messages, _MESSAGE_KEY, order, 1, "copy").drop("copy")


def _initial_jump_table(replies: DataFrame) -> DataFrame:
    """Create a path of length one per message, with ``above`` set to its parent id if the parent exists."""
    with_tree_size = lookup_join(
        replies,
        replies.groupBy("conv_id").agg(count("*").alias("tree_size")),
        ["conv_id"],
    )
    parents = replies.select(
        "conv_id",
        col("message_id").alias("parent_id"),
        col("message_id").alias("above"),
    )
    return lookup_join_materialized(
        with_tree_size, parents, ["conv_id", "parent_id"], "left"
    ).select(
        *_MESSAGE_KEY,
        "tree_size",
        "above",
        lit(1).cast("long").alias("n_turns"),
        col("score").isNotNull().cast("long").alias("n_scores"),
        zeroifnull("score").alias("score_sum"),
    )


def _union_rooted_paths(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the paths that have reached a root. Each appears in the table of the join that completed it."""
    return union_all(tables).filter("above IS NULL")


def _double_paths(tables: Sequence[DataFrame]) -> DataFrame:
    """Extend each unrooted path with the path that starts at its next ancestor."""
    unrooted_paths = tables[-1].filter(_UNROOTED_CONDITION)
    jump_distance = 2 ** (len(tables) - 1)
    paths = (
        _union_rooted_paths(tables)
        .filter(col("tree_size") > jump_distance)
        .unionByName(unrooted_paths)
    )
    next_columns = [
        col(name).alias(f"next_{name}") for name in ("above", *_SUM_COLUMNS)
    ]
    ancestor_paths = paths.select(
        "conv_id", col("message_id").alias("above"), *next_columns
    )
    return lookup_join_materialized(
        unrooted_paths, ancestor_paths, ["conv_id", "above"]
    ).select(
        *_MESSAGE_KEY,
        "tree_size",
        col("next_above").alias("above"),
        *((col(name) + col(f"next_{name}")).alias(name) for name in _SUM_COLUMNS),
    )


def _build_jump_tables(replies: DataFrame) -> list[DataFrame]:
    """Build jump tables for distances 1, 2, 4, ..., each extending the previous table's unrooted paths."""
    tables = [materialize(_initial_jump_table(replies))]
    while tables[-1].filter(_UNROOTED_CONDITION).count():
        tables.append(materialize(_double_paths(tables)))
    return tables


def _expand_paths(leaves: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per ``turn`` of its path, with that turn's ``message_id``."""
    expanded = [materialize(leaves.withColumn("turn", col("n_turns")))]
    for level in reversed(range(len(tables) - 1)):
        jumps = tables[level].filter(_UNROOTED_CONDITION).select(*_MESSAGE_KEY, "above")
        jump_distance = 2**level
        joined = lookup_join_materialized(
            union_all(expanded).filter(col("turn") > jump_distance), jumps, _MESSAGE_KEY
        )
        ancestors = joined.withColumns(
            {"message_id": col("above"), "turn": col("turn") - jump_distance}
        )
        expanded.append(materialize(ancestors.drop("above")))
    return union_all(expanded)


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` root-to-leaf paths of each tree.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. It is scanned twice, first without ``role`` and ``text``. The result has
    ``conv_id``, ``branch`` (1-based), ``branch_score``, the path's ``n_turns``, ``turn`` (1-based),
    ``message_id``, ``role`` and ``text``.

    A path's score is the mean of its message scores, ignoring null and NaN. Unscored paths rank last,
    and ties go to the longer path and then the smaller leaf id. A message whose parent is null or
    missing is a root. Messages with a null ``conv_id`` or ``message_id`` are excluded, as are messages
    in a cycle and their descendants. Rows with the same key are deduplicated, keeping the highest score.
    """
    tables = _build_jump_tables(materialize(_deduplicate_messages(messages)))
    parent_keys = (
        tables[0].select("conv_id", col("above").alias("message_id")).distinct()
    )
    paths = _union_rooted_paths(tables).join(parent_keys, _MESSAGE_KEY, "left_anti")
    scored = paths.withColumn("branch_score", try_divide("score_sum", "n_scores"))
    order = [desc_nulls_last("branch_score"), desc("n_turns"), "message_id"]
    path_columns = ("conv_id", "branch", "branch_score", "n_turns")
    leaves = top_n_per_group(scored, ["conv_id"], order, branches, "branch").select(
        *path_columns, "message_id"
    )

    # A message is on at most `branches` paths, so this join has no skewed keys.
    with_content = _expand_paths(leaves, tables).join(
        _deduplicate_messages(messages, "role", "text"), _MESSAGE_KEY
    )
    return with_content.select(*path_columns, "turn", "message_id", "role", "text")
