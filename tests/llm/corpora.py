"""Small corpora. All their texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "ids start row row_key text_key kept node score anchor tree _salt".split()
    + ["a.b c"]
)
_SYLLABLES = "an er in on re ti st ou ble ing wh ed ö é ñ".split()


def generate_text(seed: int, word_count: int) -> str:
    """Generate lines of synthetic words, deterministically for a given seed."""
    rng, parts = random.Random(seed), []
    for _ in range(word_count):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word.capitalize() if not parts or "." in parts[-1] else word)
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0])
    return "".join(parts[:-1]) + "."


def make_edge_case_rows(long_text_word_count: int = 40_000) -> list[tuple]:
    """Build rows covering nulls, empty and very long texts, duplicate rows and IDs, and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text(-1, 60)),
        (None, None),
        (9004, generate_text(9004, 60)),
        (9004, generate_text(9004, 60)),
        (9005, generate_text(9005, 50)),
        (9005, generate_text(9006, 50)),
        (
            -(2**62),
            "ΟΔΟΣ İstanbul J\u030c e\u0301 \u0301x 漢😀\u00a0n\u2003s\x85\x1c\x00 it's I'LL",
        ),
        (
            2**62 + 1,
            "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. 12.5% </w> x</w>, A, ..., 's.",
        ),
        (9007, generate_text(9007, long_text_word_count)),
        (9008, "a" * 20_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame in three partitions, with extra columns to test name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, converting arrays to hashable tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns).collect()
    )
