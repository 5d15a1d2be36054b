"""Preprocess and tokenize a corpus: language filtering, line and near-duplicate removal, and decontamination.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes the Spark session, the output of the previous stage, and the corpus directory. Every stage except
the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import bpe, decontamination, language, line_templates, simhash
from clicktrail.llm.plans import default_tokenizer, limit_arrow_batch_size, read_table
from clicktrail.session import build_session
from clicktrail.sources.files import get_shared_root, store


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no dominant known language.

    The tagger is trained on the documents' own labels. If none is labelled, all documents with a letter are kept.
    """
    limit_arrow_batch_size(spark)
    return language.drop_unidentified(docs, language.train_tagger(docs))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove recurring lines, recompute ``n_chars``, and drop documents that become empty."""
    limit_arrow_batch_size(spark)
    cleaned = line_templates.remove_recurring_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per SimHash cluster. Null and empty texts form one cluster."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, the token count and the decoded text's checksum. Null is treated as empty."""
    limit_arrow_batch_size(spark)
    return bpe.encode(docs, default_tokenizer(), round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table. Each output is materialized, then deleted once the next is written."""
    docs = read_table(spark, data_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = get_shared_root(spark).fresh(f"{name}-")
        docs = store(stage(spark, docs, data_dir), stage_dir.path)
        if previous_dir is not None:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
