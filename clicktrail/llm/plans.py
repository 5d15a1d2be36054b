"""Predefined jobs over a corpus directory containing ``documents``, ``embeddings``, ``pages`` and ``benchmark``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    line_templates,
    maxent,
    nn_descent,
    simhash,
    wrappers,
)

TOKENIZER_FILE = "word_bpe_49k.json"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the Arrow batch size limit and read a Parquet table from the corpus directory."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.BpeTokenizer:
    """Return the jobs' BPE tokenizer. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 90% split of the corpus and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = maxent.train(docs.filter(~held_out))
    return maxent.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 checksums to verify the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, default_tokenizer(tokenizer_dir), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    cleaned = line_templates.clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("dropped_lines").cast("long").alias("n_dropped")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and flag one representative per cluster to keep."""
    return nn_descent.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items in each document, either verbatim or with different numbers, names and units."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    pages = wrappers.extract_main_text(read_table(spark, data_dir, "pages"))
    text = F.array_join("blocks", " ")
    n_chars = F.length(text).cast("long")
    return pages.select(
        "page_id", "url", text.alias("text"), n_chars.alias("n_chars"), "n_template"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document names or quotes, alongside the results of a three-phrase baseline search."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    baseline_spans = F.filter("spans", lambda span: span["base"])

    def format_labels(matched_spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matched_spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(baseline_spans).cast("long").alias("n_base"),
        F.array_min(baseline_spans["first_word"]).cast("long").alias("first_word"),
        F.array_max(baseline_spans["first_word"]).cast("long").alias("last_word"),
        format_labels(baseline_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on a two-thirds split and predict the language of every document and its spans."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    tagged = language.tag_languages(docs, language.train_tagger(docs.filter(~held_out)))
    return tagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )
