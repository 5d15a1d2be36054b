"""Corpus-wide word counts and bounded collection of the most frequent words."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import iter_chunks, sanitize_text

# Longer words are excluded from the top words, so a row limit also bounds the bytes collected.
MAX_WORD_BYTES = 48

# A task merges and flushes its partial counts once it has buffered this many rows.
_COUNT_BUFFER_SIZE = 500_000


def count_words(
    docs: DataFrame, text_column: str, tokenize: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return each ``word`` that ``tokenize`` extracts from the texts, with its exact ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (chunk for batch in batches for chunk in iter_chunks(batch[0])):
            buffer.append(
                pa.RecordBatch.from_struct_array(
                    tokenize(texts).cast(pa.string()).value_counts()
                )
            )
            if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
                yield from _merge_counts(buffer)
                buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    partial_counts = docs.select(sanitize_text(text_column).alias("text")).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def collect_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows of materialized counts, most frequent first. Ties are kept or dropped together.

    The minimum count is derived from a histogram, which avoids sorting or ranking the words on the cluster.
    """
    counts = counts.filter(F.octet_length("word") <= MAX_WORD_BYTES)
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .take(limit)
    )
    running_totals = accumulate(row["words"] for row in histogram)
    top_counts = [
        row["count"] for row, total in zip(histogram, running_totals) if total <= limit
    ]
    top_words = counts.filter(
        F.col("count") >= top_counts[-1] if top_counts else F.lit(False)
    )
    return top_words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = (
        pa.Table.from_batches(counts)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return (
        totals.select(["values", "counts_sum"])
        .rename_columns(["word", "count"])
        .to_batches()
    )
