"""Chunk-level deduplication and caching for byte-level BPE tokenizers.

These tokenizers never merge a visible character with the whitespace after it, or a letter or digit
with the punctuation after it. Splitting text at these boundaries yields chunks, mostly single
words, whose token ids are independent of context, so each distinct chunk needs encoding only once.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from siftwell.llm.batches import binary_array, raw_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_BYTES = 64 * 1024 * 1024

_ENTRY_OVERHEAD = 120
_SPACE_CUT, _PUNCTUATION_CUT = 1, 2
# An optional space followed by UTF-8 encoded ASCII or Latin-1 letters.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")


def _byte_symbols() -> str:
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(256)
    )


# Vocabulary symbol for each byte. Visible Latin-1 bytes map to themselves, and the rest to code points above U+00FF.
BYTE_SYMBOLS = _byte_symbols()


def plain_word(chunk: bytes) -> str | None:
    """Return the chunk as byte symbols if it is a plain word that needs no splitting (the common case), else None."""
    return (
        charmap_decode(chunk, "strict", BYTE_SYMBOLS)[0]
        if _PLAIN_WORD.fullmatch(chunk)
        else None
    )


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")


def _flags(characters: str, flag: int) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode())).astype(np.uint8) * flag


_ALPHANUMERIC = string.ascii_letters + string.digits
_CHUNK_END_FLAGS = _flags(_ALPHANUMERIC + string.punctuation, _SPACE_CUT) | _flags(
    _ALPHANUMERIC, _PUNCTUATION_CUT
)
_CHUNK_START_FLAGS = _flags(string.whitespace, _SPACE_CUT) | _flags(
    ".,;:!?", _PUNCTUATION_CUT
)


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a chunk may start, with an extra entry for the end offset."""
    end_flags = _CHUNK_END_FLAGS.take(data[:-1])
    # Two-byte characters at or above U+00C0 are never whitespace.
    end_flags[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = end_flags & _CHUNK_START_FLAGS.take(data[1:])
    return is_boundary


def supports_chunked_encoding(spec: dict) -> bool:
    """Check whether a tokenizer, given as parsed JSON, produces the same ids chunk by chunk as for the whole text."""
    config = spec.get("pre_tokenizer") or {}
    is_plain = (
        config.get("type") == "ByteLevel"
        and config.get("use_regex", True)
        and not config["add_prefix_space"]
    )
    return (
        is_plain
        and not spec.get("normalizer")
        and not any(map(_is_context_sensitive, spec["added_tokens"]))
    )


def _is_context_sensitive(token: dict) -> bool:
    """Check whether an added token depends on its context, or could span a chunk boundary or occur in a plain word."""
    uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    content = token["content"].encode()
    return bool(
        uses_context
        or _find_chunk_boundaries(np.frombuffer(content, np.uint8)).any()
        or plain_word(content + b"a")
    )


class ChunkEncoder:
    """Text encoder that caches token ids per chunk and calls ``encode_chunks`` only for cache misses.

    The cache keeps the first chunks seen, which tend to include the common ones, up to a byte limit.
    """

    def __init__(self, encode_chunks: Callable[[list[bytes]], Iterable[Sequence[int]]]):
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = _find_chunk_boundaries(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        packed = self._packed_ids(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = raw_bytes(
            pa.array(packed, pa.large_binary()).take(chunks.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
            ids.view("i4"),
        )

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, chunks))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        for idx, ids in zip(
            cache_misses,
            self._encode_chunks([chunks[idx] for idx in cache_misses]),
            strict=True,
        ):
            packed[idx] = array("i", ids).tobytes()
        if self._known_bytes < MAX_REMEMBERED_BYTES:
            entries = {chunks[idx]: packed[idx] for idx in cache_misses}
            self._known |= entries
            self._known_bytes += _ENTRY_OVERHEAD * len(entries) + sum(
                map(len, [*entries, *entries.values()])
            )
        return packed
