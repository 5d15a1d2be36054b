"""Streaming file sources."""

import re

from pyspark.sql import DataFrame, SparkSession

from clicktrail.schemas import Schema
from clicktrail.sources.files import Folder


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream existing and new files from a directory recursively, reading each file exactly once."""
    Folder(spark, path).create()
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(recursiveFileLookup="true", **options).load(path)


def stream_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream a Parquet table in place, from either a directory or a single file."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no table at {path}")
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Spark can only stream a single file through a glob pattern.
    pattern = "{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) + "}"
    return spark.readStream.schema(schema).parquet(parent + separator + pattern)
