import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from siftwell.llm import chunks, queries
from siftwell.llm.bpe import BytePairCodec, MergeTables
from siftwell.llm.chunks import ChunkEncoder, read_tokenizer
from siftwell.runtime import literal_table
from tests.helpers import assert_rows, physical_plan, sample_dir, read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    sha256,
    random_text,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *"aast1.,!'é \n\t \u0085 漢🙂࢏",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
    "====",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def tables():
    return MergeTables.parse(read_tokenizer())


@settings(max_examples=400)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(library, tables, texts):
    ids = ChunkEncoder(tables.encode_chunks)(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tables.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_tokenizer_with_small_cache(
    library, tables, monkeypatch
):
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_BYTES", 1_000)
    rng = random.Random(1)
    encoder = ChunkEncoder(tables.encode_chunks)
    for _ in range(3):
        texts = [
            library.decode(rng.choices(range(50_257), k=6), False).replace(" ", "", 3)
            for _ in range(5_000)
        ]
        assert encoder(pa.array(texts)).to_pylist() == [
            library.encode(text).ids for text in texts
        ]


def test_unreachable_vocab_token_is_not_emitted():
    spec = json.loads(read_tokenizer())
    merges = [["a", "b"], ["b", "c"], ["a", "bc"]]
    symbols = [*list(spec["model"]["vocab"])[:256], *map("".join, merges)]
    spec["model"] |= {
        "vocab": {symbol: token_id for token_id, symbol in enumerate(symbols)},
        "merges": merges,
    }
    spec_json = json.dumps(spec | {"added_tokens": []})
    assert MergeTables.parse(spec_json).encode_chunks([b"abc"]) == [
        Tokenizer.from_str(spec_json).encode("abc").ids
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, tokenizer_path("word_bpe_49k.json"))


def test_codec_handles_edge_cases(spark, library):
    codec = BytePairCodec(spark)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        random_text("long", 200_000),
    ]
    encoded = codec.encode_documents(
        documents(spark, [(None, text, "x") for text in texts], "ids string")
    )
    assert [(row.ids, row.n_tokens) for row in encoded.collect()] == [
        (ids, len(ids)) for ids in reference_token_ids(texts)
    ]
    assert codec.encode_documents(documents(spark, [])).collect() == []

    edge_case_ids = [[8582, 64], [64, 50_256, 60_000], []]
    ids = literal_table(
        spark, zip([*edge_case_ids, None, [None, -1, 64]]), "ids array<int>"
    )
    decoded = [row[0] for row in ids.select(codec.decode(col("ids"))).collect()]
    assert decoded == [
        *(
            library.decode(token_ids, skip_special_tokens=False)
            for token_ids in edge_case_ids
        ),
        "",
        "a",
    ]


def test_query_matches_reference_tokenizer_without_shuffle(spark):
    rows = read_table_rows(sample_dir(), "documents")
    result = queries.bpe_round_trip(spark, sample_dir())
    expected = [
        (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(row["text"]))
        for row, ids in zip(rows, reference_token_ids([row["text"] for row in rows]))
    ]
    assert_rows(result, expected)
    assert "Exchange" not in physical_plan(result)
