"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni no ta".split(),
    "bb": "sch ung ver ß ür ein pf lich ach tz".split(),
    "cc": "ба ви го ду же зы ло ми ню ра".split(),
}

# Edge-case inputs that operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "ONE\x0btwo\x0cthree",
    "İstanbul K ΟΔΥΣΣΕΥΣ é    x 日本語。 😀😀 \x00\x1c",
    "12 345 ... !!!",
    "x" * 50_000,
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "node",
    "row",
    "rank",
    "_salt",
    "_0",
    "text_hash",
    "words",
    "host",
    "dropped",
    "dotted.name",
]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by ``sort_key``, nulls last. Assert that any conflicting columns are unchanged."""
    rows = df.toArrow().sort_by(sort_key).to_pylist()
    if CONFLICTING_COLUMNS[-1] in df.columns:
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_table_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
