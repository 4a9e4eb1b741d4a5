"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

SOFT_SYLLABLES = ("la", "mi", "no", "su", "ela", "ión", "ri", "ama")
HARD_SYLLABLES = ("krz", "tsch", "pf", "öck", "gru", "wex", "dzy", "ßt")
# Column names that the operators use internally or return.
CONFLICTING_COLUMNS = (
    "row key size chance group priority copies target rank bin digest locator hit kept text_hash fingerprint bucket "
    "component score rejected count word place label draw trains block piece start length ids offset pool tag query"
).split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SOFT_SYLLABLES
) -> str:
    """Generate a reproducible text of `num_words` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Two  WORDS"),
    (9006, "two words\n"),
    (9007, "ÄÖ İ ß no break \x00 \x1c \U0001f697 漢字 é"),
    (9008, "12 34 !!! ..."),
    (9009, "x" * 5000),
    (9010, generate_text(1, 70_000)),
    (9011, "a repeated row with some words"),
    (9011, "a repeated row with some words"),
    (9011, "the same id with another text"),
    (None, "a row without an id"),
    (None, "one"),
    (None, None),
    (-5, "a negative id"),
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_columns: Sequence[str] = (),
    parts: int = 3,
) -> DataFrame:
    """Build a documents DataFrame with string `extra_columns`, plus dummy columns to expose name collisions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs_df.repartition(parts).select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or "",
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def least(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the TOKENIZER_DIR directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
