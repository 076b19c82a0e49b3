"""Byte-level BPE encoding over a word trie, so that shared prefixes are encoded only once.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix, so it is
enough to know the last token of every prefix. That is the only token ending at that position that
is compatible with the token before it (van Antwerpen and Neubeck, 2024). Each task builds a trie of
its distinct words and tracks these last tokens in a depth-first traversal. Encoding is linear in
word length and needs no shuffle.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size
from tokenizers.pre_tokenizers import ByteLevel

from siftwell.llm.batches import iter_text_slices
from siftwell.llm.chunks import (
    BYTE_SYMBOLS,
    ChunkEncoder,
    supports_chunked_encoding,
    plain_word,
    read_tokenizer,
)

_NUM_BYTE_TOKENS = 256
_WORD_END = ""
_DECODE_BATCH_ROWS = 256
# Bytes of input text whose uncached words go into one trie. A larger trie shares more prefixes.
_TRIE_TEXT_BYTES = 1 << 22


@contextmanager
def _pause_gc() -> Iterator[None]:
    """Temporarily disable garbage collection, which would repeatedly scan a growing trie that has no cycles."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _build_trie(words: Iterable[str]) -> dict:
    """Build a radix trie in which each node maps an edge's first symbol to ``(edge label, child node)``."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            symbol = word[depth]
            if symbol not in node:
                node[symbol] = (word[depth:], {})
            edge, child = node[symbol]
            if not word.startswith(edge, depth):
                prefix_len = 1
                while word.startswith(edge[prefix_len], depth + prefix_len):
                    prefix_len += 1
                edge, child = node[symbol] = (
                    edge[:prefix_len],
                    {edge[prefix_len]: (edge[prefix_len:], child)},
                )
            node, depth = child, depth + len(edge)
        node[_WORD_END] = word
    return root


@dataclass(frozen=True)
class MergeTables:
    """BPE lookup tables, with tokens ranked in creation order: the byte tokens, then one token per merge.

    ``endings`` maps each token prefix to the ``(rank, length)`` of the tokens that are suffixes of
    it, longest first. ``spellings`` holds the bytes for each token id.
    """

    parts: list[tuple[int, int]]
    merged: dict[tuple[int, int], int]
    endings: dict[str, tuple[tuple[int, int], ...]]
    ids: list[int]
    special_ids: dict[str, int]
    spellings: pa.Array

    @classmethod
    def parse(cls, tokenizer_json: str) -> MergeTables:
        """Parse a plain byte-level BPE tokenizer. Raise ``ValueError`` for any other type."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not supports_chunked_encoding(spec)
        ):
            raise ValueError("Not a plain byte-level BPE tokenizer")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = [*symbol_to_byte, *map("".join, merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merged = {
            (ranks[left], ranks[right]): rank
            for rank, (left, right) in enumerate(merges, _NUM_BYTE_TOKENS)
        }
        if len(ranks) < len(tokens) or any(
            max(pair) >= rank for pair, rank in merged.items()
        ):
            raise ValueError(
                "Every token must come from one merge, of tokens that were made before it"
            )

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            model["vocab"][token]: bytes(map(symbol_to_byte.get, token))
            for token in tokens
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_ids.items()
        }
        spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )
        parts = [*((byte, byte) for byte in range(_NUM_BYTE_TOKENS)), *merged]
        tables = cls(
            parts,
            merged,
            {},
            [model["vocab"][token] for token in tokens],
            special_ids,
            spellings,
        )
        tables._list_endings(ranks)
        return tables

    def _list_endings(self, ranks: dict[str, int]) -> None:
        # A token is unreachable if BPE would split its own text differently.
        reachable = set(range(_NUM_BYTE_TOKENS))
        for (left, right), token in self.merged.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, token)
            ):
                reachable.add(token)
        self.endings[""] = ()
        for prefix in sorted(
            {token[:end] for token in ranks for end in range(1, len(token) + 1)},
            key=len,
        ):
            suffix = prefix[1:]
            while suffix not in self.endings:
                suffix = suffix[1:]
            exact_match = (
                ((ranks[prefix], len(prefix)),)
                if ranks.get(prefix) in reachable
                else ()
            )
            self.endings[prefix] = exact_match + self.endings[suffix]

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Check that no merge ranked below ``limit`` crosses the token boundary, by undoing merges in reverse."""
        merged, parts = self.merged, self.parts
        while merged.get((left, right), limit) >= limit:
            if left > right and left >= _NUM_BYTE_TOKENS:
                limit, left = left, parts[left][1]
            elif right >= _NUM_BYTE_TOKENS:
                limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token ids. Words must be given in the vocabulary's byte symbols."""
        endings = self.endings
        is_compatible = cache(self._stay_apart)
        no_limit = len(self.parts)
        encoded, last_tokens = {}, []
        stack = [(0, "", *branch) for branch in _build_trie(words).values()]
        while stack:
            depth, suffix, edge, node = stack.pop()
            del last_tokens[depth:]
            for symbol in edge:
                depth += 1
                suffix += symbol
                while suffix not in endings:
                    suffix = suffix[1:]
                for candidate in endings[suffix]:
                    token, length = candidate
                    if length == depth or is_compatible(
                        last_tokens[-length][0], token, no_limit
                    ):
                        last_tokens.append(candidate)
                        break
            if _WORD_END in node:
                encoded[node.pop(_WORD_END)] = self._unwind(last_tokens)
            if node:
                stack += [(depth, suffix, *branch) for branch in node.values()]
        return encoded

    def _unwind(self, last_tokens: list[tuple[int, int]]) -> list[int]:
        ids, end = [], len(last_tokens)
        while end:
            token, length = last_tokens[end - 1]
            ids.append(self.ids[token])
            end -= length
        return ids[::-1]

    def encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        """Return the token ids of each UTF-8 chunk, splitting it on special tokens and then into words."""
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        split_on_special_tokens = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        # Use the library's own pre-tokenizer, because the set of letters varies by Unicode version.
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def split_chunk(chunk: bytes) -> Iterator[str | int]:
            for part in split_on_special_tokens(chunk.decode()):
                if part in self.special_ids:
                    yield self.special_ids[part]
                else:
                    yield from (word for word, _ in pre_tokenize(part))

        words = list(map(plain_word, chunks))
        splits = {
            idx: list(split_chunk(chunks[idx]))
            for idx, word in enumerate(words)
            if word is None
        }
        with _pause_gc():
            encoded = self.encode_words(
                word for word in chain(words, *splits.values()) if isinstance(word, str)
            )
        ids = list(map(encoded.get, words))
        for idx, pieces in splits.items():
            ids[idx] = [
                token_id
                for piece in pieces
                for token_id in encoded.get(piece, (piece,))
            ]
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.spellings))),
            flat,
            None,
        )
        offsets = pa.concat_arrays(
            [
                pa.array([0], pa.int32()),
                pc.cumulative_sum(ids.value_lengths().fill_null(0)),
            ]
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.spellings.take(valid_ids).fill_null(b"")
            ),
            b"",
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


class BytePairCodec:
    """Column encoder and decoder that exactly matches the tokenizers library for the same tokenizer file.

    Special tokens are recognised when encoding and preserved when decoding, but never added. There is
    no truncation or padding. Null text is encoded as an empty string, and null ids decode to one.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        # Broadcast plain values only, so executors can deserialize them without this package.
        self._tables = spark.sparkContext.broadcast(
            vars(MergeTables.parse(read_tokenizer(tokenizer_path)))
        )

    def encode(self, text: Column) -> Column:
        """Encode a text column to token ids."""
        broadcast_tables = self._tables

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = ChunkEncoder(MergeTables(**broadcast_tables.value).encode_chunks)
            return (
                encoder(texts)
                for batch in batches
                for _, texts in iter_text_slices(batch, _TRIE_TEXT_BYTES)
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference to the ids.
        return arrow_udf(encode_batches, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Decode a column of token ids to text."""
        broadcast_tables = self._tables

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = MergeTables(**broadcast_tables.value)
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield tables.decode(batch[start : start + _DECODE_BATCH_ROWS])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, computed in a single Python UDF."""
        broadcast_tables = self._tables

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = MergeTables(**broadcast_tables.value)
            encoder = ChunkEncoder(tables.encode_chunks)
            for ids in (
                encoder(texts)
                for batch in batches
                for _, texts in iter_text_slices(batch, _TRIE_TEXT_BYTES)
            ):
                yield pa.StructArray.from_arrays(
                    [ids, tables.decode(ids)], ["ids", "decoded"]
                )

        return arrow_udf(
            round_trip_batches, "ids array<int>, decoded string"
        ).asNondeterministic()(text)

    def encode_documents(self, documents: DataFrame) -> DataFrame:
        """Add the token ``ids`` and the token count ``n_tokens`` to every row, including duplicates."""
        encoded_df = documents.withColumn("ids", self.encode(col("text")))
        return encoded_df.withColumn("n_tokens", size("ids").cast("long"))
