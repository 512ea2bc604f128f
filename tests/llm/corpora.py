"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.frames import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# The operators' intermediate and output column names, plus one name that requires quoting.
CLASHING_NAMES = (
    "identity",
    "_identity",
    "_fields",
    "_page",
    "_dropped",
    "_cleaned",
    "_language",
    "_salt",
    "row_no",
    "digest",
    "keep_id",
    "node",
    "key",
    "shard",
    "luck",
    "size",
    "doc",
    "site",
    "slot",
    "score",
    "license",
    "start",
    "vector",
    "turns",
    "a.b c",
)

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id, text and optionally language and source."""
    padded_rows = ([*row, None, None][:4] for row in rows)
    return create_small_df(
        spark,
        ([*row, row[1] and len(row[1]) or 0] for row in padded_rows),
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def random_words(seed: int, n_words: int, alphabet: str = ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def random_text(seed: int, n_words: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
