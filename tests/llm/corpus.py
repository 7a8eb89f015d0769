"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from millwright.operators.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\n\nÉé 😀 z\x00z\r\n",
    "a a a a a a a a",
    "İstanbul ſ K   ok",
]


def make_random_text(num_words: int, seed: int = 0, vocabulary: int = 100_000) -> str:
    """Generate a text of random words. The default vocabulary is large enough that no phrase repeats by chance."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``. IDs are sequential from 0 by default."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect all rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row["doc_id"] is None, row["doc_id"]))


def positions(spans: Sequence[Row]) -> list[int]:
    return [pos for span in spans for pos in range(span["start"], span["end"])]
