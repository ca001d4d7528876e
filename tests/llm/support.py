"""Helpers and small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.frames import create_small_df

Document = tuple[int | None, str | None]

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabulary files",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash key load lane start score count position term group label weight shard "
    "fingerprint verdict report n_words line_numbers dropped host copy blob_id other_doc_id"
).split()


def random_text(
    seed: int, n_words: int, syllables: str = "ba ko ti mu ren sal do vi"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (
        9004,
        "ÉCOLE école İstanbul ǅ \u017f K\u00a0nbsp\u2028sep\x85next\x1cunit 日本語 🙂 \x00 nul",
    ),
    (9005, "\n".join(random_text(seed, 40) + "." for seed in range(1000, 1800))),
    (9006, "x" * 30_000),
    (9007, random_text(1, 30)),
    (9007, random_text(1, 30)),
    (9008, random_text(2, 30)),
    (9008, random_text(3, 30)),
    (None, random_text(4, 30)),
    (None, None),
    (-5, "one"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values_by_column = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values_by_column.values()))
