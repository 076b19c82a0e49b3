"""Store token ids as Arrow stream files of fixed-length sequences that can be memory-mapped for training.

Each task encodes one range of document ids and writes one file. Documents are packed contiguously,
each followed by an end-of-document token, and only a file's last sequence is padded. Each row has:

- ``input_ids`` and ``attention_mask``: fixed-size lists, with the mask false for padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets.

The Parquet table ``manifest`` lists the files in order. It is written last, so its presence marks
the output directory as complete.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, octet_length
from tokenizers import Tokenizer

from siftwell.llm.batches import binary_array, iter_text_slices
from siftwell.llm.chunks import (
    ChunkEncoder,
    supports_chunked_encoding,
    plain_word,
    read_tokenizer,
)
from siftwell.runtime import resolve_hadoop_path

MANIFEST = "manifest"

_FILE_STATS_SCHEMA = (
    "shard int, file string, n_documents long, n_sequences long, n_tokens long"
)
_SLICE_BYTES = 1 << 21


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            uri.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _load_encoder(
    tokenizer_json: str,
) -> tuple[Callable[[pa.Array], pa.ListArray], int]:
    """Return a batch encoder whose output matches the tokenizers library, and the maximum token id."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_word = tokenizer.model.tokenize

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_chunks(chunks: list[bytes]) -> Iterator[list[int]]:
        for chunk, word in zip(chunks, map(plain_word, chunks)):
            yield (
                [token.id for token in encode_word(word)]
                if word
                else encode_text(chunk.decode())
            )

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(map(encode_text, texts.to_pylist()), pa.list_(pa.int32()))

    use_chunks = supports_chunked_encoding(json.loads(tokenizer_json))
    return ChunkEncoder(encode_chunks) if use_chunks else encode_full_texts, max(
        tokenizer.get_vocab().values()
    )


@dataclass(frozen=True)
class TokenWriter:
    """Writes sequences of ``sequence_length`` token ids, with ``batch_sequences`` sequences per record batch.

    Each file covers about ``file_text_bytes`` of input text. Token ids are stored as uint16 if the
    vocabulary fits, and as uint32 otherwise.
    """

    end_id: int
    sequence_length: int = 2_048
    batch_sequences: int = 256
    file_text_bytes: int = 64 * 1024 * 1024

    def write(
        self, documents: DataFrame, output_dir: str, tokenizer_path: str | None = None
    ) -> DataFrame:
        """Tokenize all rows, write them to ``output_dir`` in ``doc_id`` order, and return the manifest.

        Null ids sort last, rows with the same id are ordered by text, and duplicate rows are kept.
        Null or empty text is encoded as just ``end_id``. Empty input produces an empty manifest.
        Raises ``FileExistsError`` if the directory already contains a manifest.
        """
        spark = documents.sparkSession
        texts = documents.select(col("doc_id").cast("long"), "text")
        filesystem, hadoop_path = resolve_hadoop_path(spark, output_dir)
        output_dir = filesystem.makeQualified(hadoop_path).toString()
        if filesystem.exists(resolve_hadoop_path(spark, f"{output_dir}/{MANIFEST}")[1]):
            raise FileExistsError(f"{output_dir} holds finished token files")
        tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_shards = max(
            math.ceil(text_bytes / self.file_text_bytes),
            spark.sparkContext.defaultParallelism,
        )

        order = asc_nulls_last("doc_id")
        ordered = texts.repartitionByRange(n_shards, order).sortWithinPartitions(
            order, "text"
        )
        file_stats = ordered.mapInArrow(
            lambda batches: self._write_shard(batches, output_dir, tokenizer.value),
            _FILE_STATS_SCHEMA,
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        file_stats.withColumn("start", start_offset).write.parquet(
            f"{output_dir}/{MANIFEST}"
        )
        return read_manifest(spark, output_dir)

    def _write_shard(
        self, batches: Iterator[pa.RecordBatch], output_dir: str, tokenizer_json: str
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encode, max_token_id = _load_encoder(tokenizer_json)
        dtype = np.uint16 if max(max_token_id, self.end_id) < 2**16 else np.uint32
        encoded = (
            (batch["doc_id"][row_slice], encode(texts))
            for batch in chain([first_batch], batches)
            for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES)
        )
        shard, (filesystem, output_dir) = (
            TaskContext.get().partitionId(),
            _resolve_filesystem(output_dir),
        )
        stats = {
            "file": f"tokens-{shard:06d}.arrows",
            "n_documents": 0,
            "n_sequences": 0,
            "n_tokens": 0,
        }
        # Retries are safe: every task attempt writes the same bytes, and only a complete file is renamed into place.
        temp_path = f"{output_dir}/.attempt-{uuid.uuid4().hex}"
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
            sink, self._schema(dtype)
        ) as stream:
            for sequences in self._pack(encoded, dtype):
                stream.write_batch(sequences)
                stats["n_documents"] += len(sequences["doc_ids"].values)
                stats["n_sequences"] += len(sequences)
                stats["n_tokens"] += sequences["attention_mask"].values.true_count
        filesystem.move(temp_path, f"{output_dir}/{stats['file']}")
        yield pa.RecordBatch.from_pylist([stats]).add_column(
            0, "shard", pa.array([shard], pa.int32())
        )

    def _schema(self, dtype: type) -> pa.Schema:
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(dtype), self.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        return pa.schema(fields)

    def _pack(
        self, encoded: Iterable[tuple[pa.Array, pa.ListArray]], dtype: type
    ) -> Iterator[pa.RecordBatch]:
        """Pack the token stream into full batches, followed by a partial batch for any remainder."""
        tokens_per_batch = self.batch_sequences * self.sequence_length
        tokens = np.empty(0, dtype)
        doc_ids = pa.array([], pa.int64())
        doc_ends = np.empty(0, np.int64)
        for new_doc_ids, token_ids in encoded:
            end_offsets = token_ids.offsets.to_numpy()[1:]
            doc_ends = np.concatenate(
                [
                    doc_ends,
                    len(tokens) + end_offsets + np.arange(1, len(end_offsets) + 1),
                ]
            )
            tokens = np.concatenate(
                [
                    tokens,
                    np.insert(
                        token_ids.values.to_numpy().astype(dtype),
                        end_offsets,
                        self.end_id,
                    ),
                ]
            )
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            while len(tokens) >= tokens_per_batch:
                n_complete = np.searchsorted(doc_ends, tokens_per_batch, "right")
                yield self._batch(
                    tokens[:tokens_per_batch],
                    doc_ids[:n_complete],
                    doc_ends[:n_complete],
                )
                tokens = tokens[tokens_per_batch:]
                doc_ids = doc_ids[n_complete:]
                doc_ends = doc_ends[n_complete:] - tokens_per_batch
        if len(tokens):
            yield self._batch(tokens, doc_ids, doc_ends)

    def _batch(
        self, tokens: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray
    ) -> pa.RecordBatch:
        length = self.sequence_length
        padding = (0, -len(tokens) % length)
        list_offsets = np.searchsorted(
            doc_ends, np.arange(0, len(tokens) + length, length), "right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(tokens, padding)), length
            ),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(np.ones(len(tokens), bool), padding)), length
            ),
            pa.ListArray.from_arrays(list_offsets, doc_ids),
            pa.ListArray.from_arrays(
                list_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
            ),
        ]
        return pa.record_batch(columns, schema=self._schema(tokens.dtype))


class TokenFile:
    """Random access to one file's sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        self._batches = list(_read_batches(path))

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        batch_index, row = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _read_batches(path: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(path)
    with filesystem.open_input_file(path) as source:
        yield from pa.ipc.open_stream(source)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest: one row per file with its ``shard``, name, counts and global token offset ``start``."""
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start long").parquet(
        f"{input_dir}/{MANIFEST}"
    )


def _read_file_documents(
    path: str, start_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    remainder = np.empty(0, "<u4")
    for batch in _read_batches(path):
        doc_ends = batch["doc_ends"]
        length = batch["input_ids"].type.list_size
        end_offsets = (
            len(remainder)
            + doc_ends.value_parent_indices().to_numpy() * length
            + doc_ends.values.to_numpy()
        )
        tokens = np.concatenate(
            [remainder, batch["input_ids"].values.to_numpy()], dtype="<u4"
        )
        offsets = np.concatenate([[0], end_offsets])
        token_ids = (
            binary_array(tokens, offsets)
            if as_bytes
            else pa.ListArray.from_arrays(offsets, tokens.view("<i4"))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].values,
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": token_ids,
            }
        )
        remainder = tokens[offsets[-1] :]
        start_offset = start_offset + offsets[-1]


def read_documents(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The end-of-document token is included. ``ids`` is an array or, with ``as_bytes``, a binary value
    of little-endian unsigned 32-bit integers.
    """
    filesystem, hadoop_path = resolve_hadoop_path(spark, input_dir)
    input_dir = filesystem.makeQualified(hadoop_path).toString()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_file_documents(
                f"{input_dir}/{entry['file']}", entry["start"], as_bytes
            )

    manifest = read_manifest(spark, input_dir)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        read_shards, schema
    )
