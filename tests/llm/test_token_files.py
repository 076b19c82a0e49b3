import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from siftwell.llm import queries
from siftwell.llm.token_files import TokenFile, TokenWriter, read_documents
from tests.helpers import assert_rows, sample_dir, read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    tokenizer_path,
)

WRITER = TokenWriter(end_id=2, sequence_length=8, batch_sequences=4)
# "#" has token ID 2, so the end-of-document ID also appears inside a document.
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    *[(20, "# a #")] * 2,
    *((n, random_text(n, n)) for n in range(30, 70)),
    (None, "last"),
]


def expected_token_layout(rows, name="byte_bpe_50k.json"):
    encoded = [
        [*ids, 2] for ids in reference_token_ids([text for _, text in rows], name)
    ]
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order(spark, many_tasks, tmp_path, name):
    rows = [(-9, random_text("long", 20_000)), *ROWS]
    output_dir = str(tmp_path / "with space")
    WRITER.write(
        documents(spark, [(*row, 1) for row in rows[::-1]], "start int"),
        output_dir,
        tokenizer_path(name),
    )
    assert_rows(read_documents(spark, output_dir), expected_token_layout(rows, name))


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    manifest = (
        WRITER.write(documents(spark, ROWS), str(tmp_path)).orderBy("shard").collect()
    )
    tokens = []
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        file = TokenFile(str(tmp_path / entry.file))
        sequences = [file[index] for index in reversed(range(len(file)))][::-1]
        assert pa.total_allocated_bytes() <= allocated_before
        assert (len(file), len(tokens)) == (entry.n_sequences, entry.start)
        assert all(
            len(ids) == len(mask) == 8 and not ids.flags.owndata
            for ids, mask in sequences
        )
        assert all(mask.false_count == 0 for _, mask in sequences[:-1])
        tokens += [token for ids, mask in sequences for token in ids[mask.to_pylist()]]
    assert tokens == [token for *_, ids in expected_token_layout(ROWS) for token in ids]


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, tmp_path):
    assert WRITER.write(documents(spark, []), str(tmp_path)).collect() == []
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        WRITER.write(documents(spark, ROWS), str(tmp_path))
    assert not list(tmp_path.glob("*.arrows"))


def test_query_matches_reference_tokenizer(spark):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir(), "documents")
    )
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in expected_token_layout(rows)
    ]
    assert_rows(queries.token_files(spark, sample_dir()), expected)
