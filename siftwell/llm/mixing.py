"""Mix data sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in a seeded random order and packed into blocks. Every
output shard samples its number of slots per source from a multinomial distribution. A source's
slots are numbered across shards, mapped to block numbers by a different pseudorandom permutation
in each epoch, and joined to the blocks on that number. These steps shuffle only positions; the
text is joined in last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siftwell.functions.draws import DEFAULT_SEED, random_bits
from siftwell.llm.documents import (
    DOC_KEY,
    SPACE_PATTERN,
    join_document_results,
    drop_duplicate_documents,
    select_keyed_texts,
)
from siftwell.llm.spans import extract_span_texts, length_in_words, merge_spans
from siftwell.operators.joins import join_groups
from siftwell.operators.ordering import SortedSlices
from siftwell.runtime import broadcast_if_small, literal_table, materialize

Source = str | None

_SHUFFLE_ROUNDS = 48


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a source's size."""
    targets = dict.fromkeys(sizes, Fraction(0))
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            budget * shares[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Permute ``index`` within 0 to ``size - 1`` using the swap-or-not shuffle (Hoang et al., 2012)."""

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each document's key, ``source`` and ``size`` in words.

    A null text has zero words, and a null source is treated as its own source. Rows with the same
    id and text count as one document.
    """
    texts = select_keyed_texts(
        drop_duplicate_documents(documents.select("doc_id", "text", "source")), "source"
    )
    return materialize(
        texts.select(*DOC_KEY, "source", length_in_words(col("text")).alias("size"))
    )


def source_sizes(document_sizes: DataFrame) -> dict[Source, int]:
    """Return the total word count of each source."""
    return dict(document_sizes.groupBy("source").agg(F.sum("size")).collect())


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class Mix:
    """A data mix, represented by word positions rather than text.

    ``documents`` has every document's key, ``source``, ``size``, ``source_size`` and ``target``.
    ``pieces`` has one row per document span in a block: ``shard``, ``slot``, ``offset`` within the
    block, ``source``, ``epoch``, the document's key and ``size``, and the ``start`` and ``end`` word positions.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        word_counts = self.pieces.groupBy(*DOC_KEY).agg(
            F.sum(col("end") - col("start")).alias("taken")
        )
        return join_groups(self.documents, word_counts, DOC_KEY, "left").fillna(
            0, "taken"
        )

    def taken_documents(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled document and epoch, with ``text`` reduced to the sampled words."""
        # Fully sampled texts get null spans, so they skip span extraction.
        is_partial = expr("spans[0].end - spans[0].start < size")
        sampled_spans = merge_spans(self.pieces, [*DOC_KEY, "epoch", "size"])
        sampled_spans = sampled_spans.select(
            *DOC_KEY, when(is_partial, col("spans")).alias("spans")
        )
        text = coalesce(
            array_join(extract_span_texts(col("text"), col("spans")), ""), "text"
        )
        return join_document_results(
            drop_duplicate_documents(documents), sampled_spans, {"text": text}, "inner"
        )

    def blocks(self, documents: DataFrame, separator: str = "\n\n") -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with the block's ``source``, ``doc_ids`` and ``text``."""
        piece = struct("shard", "slot", "offset", "source", "start", "end")
        doc_pieces = self.pieces.groupBy(*DOC_KEY).agg(
            collect_list(piece).alias("piece")
        )
        texts = drop_duplicate_documents(documents.select("doc_id", "text"))
        results = {
            "piece": col("piece"),
            "text": extract_span_texts(col("text"), col("piece")),
        }
        piece_texts = join_document_results(texts, doc_pieces, results, "inner").select(
            "doc_id", inline(arrays_zip("piece", "text"))
        )
        trimmed = regexp_replace(
            "text", rf"(?<!{SPACE_PATTERN}){SPACE_PATTERN}++\z", ""
        ).alias("text")
        parts = sort_array(collect_list(struct("piece.offset", "doc_id", trimmed)))
        per_slot = piece_texts.groupBy("piece.shard", "piece.slot", "piece.source")
        return per_slot.agg(
            parts["doc_id"].alias("doc_ids"),
            array_join(parts["text"], separator).alias("text"),
        )


@dataclass(frozen=True)
class Mixer:
    """Builds mixes of ``scale`` times the corpus word count, sampling each word at most ``max_epochs`` times.

    Every source contributes exactly its target, rounded to a whole word. To achieve this, samples
    beyond a source's slot quota are discarded, unsampled slots go into trailing shards, and the last
    slot may be truncated. The only other partial blocks are those at the end of a source.
    """

    scale: float = 1.0
    max_epochs: float = 3
    block_words: int = 1_024
    shard_blocks: int = 1_024
    seed: int = DEFAULT_SEED

    def mix(self, document_sizes: DataFrame, weights: Mapping[Source, float]) -> Mix:
        """Build a mix from the output of :func:`compute_document_sizes`. Sources without a weight are not sampled."""
        sizes = source_sizes(document_sizes)
        targets = compute_source_targets(
            sizes, weights, self.scale * sum(sizes.values()), self.max_epochs
        )
        rows = []
        for source_no, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        ):
            size = sizes[source]
            target_words = round(targets[source])
            epochs, remainder = divmod(target_words, max(size, 1))
            slots = epochs * math.ceil(size / self.block_words) + math.ceil(
                remainder / self.block_words
            )
            rows.append(
                (source_no, source, size, float(targets[source]), target_words, slots)
            )
        schema = "source_no long, source string, source_size long, target double, words long, slots long"
        sources = broadcast_if_small(
            literal_table(document_sizes.sparkSession, rows, schema)
        )

        documents = join_groups(
            document_sizes, sources.drop("words", "slots"), ["source"]
        )
        # Materialize, or the join's null-key filter would re-evaluate the permutation and derive its key in every round.
        slots = materialize(
            self._fill_slots(self._draw_slots(sources, [row[-1] for row in rows]))
        )
        end = least("end", col("start") + col("length") - col("offset"))
        pieces = slots.join(self._pack(documents), ["source_no", "block"]).filter(
            "offset < length"
        )
        pieces = pieces.select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            *DOC_KEY,
            "size",
            "start",
            end.alias("end"),
        )
        return Mix(documents.drop("source_no"), materialize(pieces))

    def _pack(self, documents: DataFrame) -> DataFrame:
        """Pack each source's documents into blocks, returning one span per document and ``block``."""
        sort_key = random_bits(struct(*DOC_KEY), self.seed, "packing").alias("drawn")
        non_empty = documents.filter("size > 0").select(
            "source_no", *DOC_KEY, "size", sort_key
        )
        with_offsets = SortedSlices.of(
            non_empty, ["drawn", *DOC_KEY], ["source_no"]
        ).with_running_totals({"stop": col("size")})
        doc_start = col("stop") - col("size")
        block_start = col("block") * self.block_words
        block_range = sequence(
            _int_div(doc_start, self.block_words),
            _int_div(col("stop") - 1, self.block_words),
        )
        return (
            with_offsets.result()
            .withColumn("block", explode(block_range))
            .select(
                "source_no",
                "block",
                *DOC_KEY,
                "size",
                greatest(doc_start - block_start, lit(0)).alias("offset"),
                greatest(block_start - doc_start, lit(0)).alias("start"),
                least(block_start + self.block_words - doc_start, "size").alias("end"),
            )
        )

    def _draw_slots(self, sources: DataFrame, quotas: list[int]) -> DataFrame:
        """Assign a ``shard`` to each source's slots, which are numbered by the zero-based ``visit`` column."""
        total, seed = sum(quotas), self.seed
        n_shards = math.ceil(total / self.shard_blocks)

        def sample_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    counts = np.array(quotas, np.int64)
                    if shard < n_shards:
                        rng = np.random.default_rng([seed, shard])
                        counts = rng.multinomial(
                            math.ceil(total / n_shards), counts / total
                        )
                    source_ids = np.flatnonzero(counts)
                    columns = {
                        "shard": np.full(len(source_ids), shard),
                        "source_no": source_ids,
                        "drawn": counts[source_ids],
                    }
                    yield pa.record_batch(columns)

        counts = sources.sparkSession.range(n_shards + 1).mapInArrow(
            sample_counts, "shard long, source_no long, drawn long"
        )
        preceding_count = F.sum("drawn").over(
            Window.partitionBy("source_no").orderBy("shard")
        ) - col("drawn")
        slot_ranges = (
            counts.withColumn("before", preceding_count)
            .repartition("shard")
            .join(sources, "source_no")
        )
        slot_ranges = slot_ranges.filter("before < slots")
        slot_indices = sequence(
            "before", least(col("before") + col("drawn"), "slots") - 1
        )
        trailing_shard = n_shards + _int_div(
            (col("visit") - col("before")) * n_shards, col("slots")
        )
        shard = when(col("shard") < n_shards, col("shard")).otherwise(trailing_shard)
        return slot_ranges.withColumn("visit", explode(slot_indices)).withColumn(
            "shard", shard
        )

    def _fill_slots(self, source_slots: DataFrame) -> DataFrame:
        """Assign each row a ``slot`` in its shard, a source ``block`` and the ``length`` to read from that block."""
        sort_key = random_bits(struct("source_no", "visit"), self.seed, "slots")
        slot = (
            row_number().over(
                Window.partitionBy("shard").orderBy(sort_key, "source_no", "visit")
            )
            - 1
        )
        size = col("source_size")
        full_blocks = _int_div(size, self.block_words)
        n_blocks = _int_div(size + self.block_words - 1, self.block_words)
        epoch = _int_div(col("visit"), n_blocks)
        index = col("visit") % n_blocks
        key = random_bits(struct("source", epoch), self.seed, "blocks")
        assigned = source_slots.withColumn("slot", slot).withColumns(
            {"epoch": epoch, "key": key, "full_blocks": full_blocks}
        )
        # A source's partial block comes last in every epoch, so the word count of the preceding slots is known.
        block = when(
            index < full_blocks, permute_index(index, col("full_blocks"), col("key"))
        ).otherwise(index)
        remaining_words = (
            least(size, col("words") - epoch * size) - index * self.block_words
        )
        length = least(remaining_words, lit(self.block_words)).alias("length")
        return assigned.select(
            "shard",
            "slot",
            "source_no",
            "source",
            "epoch",
            block.alias("block"),
            length,
        )
