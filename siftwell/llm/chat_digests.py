"""Digests of the content parsed from formatted conversations, used to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from siftwell.llm.chat_template import (
    MAX_TURNS_PER_PART,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from siftwell.llm.reply_trees import turns_to_messages

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")


def _parse_formatted_parts(formatted_df: DataFrame) -> DataFrame:
    """Parse each part into counts, ``turns`` (newline-delimited roles and texts) and ``loss`` (loss span text)."""
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "loss": array_join(
                extract_loss_texts(col("formatted"), col("loss_spans")), ""
            ),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        col("conv_id").cast("long"),
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        length("loss").cast("long").alias("loss_chars"),
        length("formatted").cast("long").alias("formatted_chars"),
        array_join(serialized_turns, "").alias("turns"),
        "loss",
    )


def _hash_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per conversation, hashing its sorted parts incrementally instead of buffering them."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, hashers = Counter(), {name: hashlib.sha256() for name in _TEXT_COLUMNS}
        for part in parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **counts, **digests}])


def compute_conversation_digests(
    turns: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Format linear conversations, parse them back, and return counts and digests of the turns and loss text.

    Partial SHA-256 digests cannot be merged, so the parts of a long conversation are streamed in
    order through one incremental hash. ``part_turns`` does not affect the result.
    """
    parts_df = _parse_formatted_parts(
        format_conversations(turns_to_messages(turns), part_turns=part_turns)
    )
    digest_cols = [sha2(name, 256).alias(f"{name}_sha256") for name in _TEXT_COLUMNS]
    single_part_df = parts_df.filter("n_parts = 1").select(
        "conv_id", *_COUNT_COLUMNS, *digest_cols
    )
    multi_part_df = (
        parts_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digests_df = single_part_df.unionByName(
        multi_part_df.mapInArrow(_hash_sorted_parts, single_part_df.schema)
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
