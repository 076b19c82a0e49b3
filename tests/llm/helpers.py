"""Small test corpora and reference tokenization helpers. All texts are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from siftwell.runtime import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break 　 wide line\u0085next \x1c sep\x00zero",
    "émoji 🙂🙂 and 漢字、です。 ß  é   x",
    "it's  they'll, 12.5%!  \n\n  end<|endoftext|> a  <|endoftext|><|endoftext",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(seed: object, count: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ba de ki lo mu na pe ri so tu ve wa an er in on".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: object, count: int) -> str:
    """Return the output of :func:`random_words` joined with spaces."""
    return " ".join(random_words(seed, count))


def documents(spark: SparkSession, rows, extra_columns: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra columns given as a DDL string."""
    return literal_table(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id long, text string", extra_columns])),
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and return the token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
