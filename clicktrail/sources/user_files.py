"""Read and restore directories of user CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.csv_cells import CSV_DIALECT, is_blank
from clicktrail.functions.time import floor_div
from clicktrail.schemas import USER_SCHEMA, Schema

LINES_PER_FILE = 100_000


def read_users(
    spark: SparkSession, path: str, schema: Schema = USER_SCHEMA
) -> DataFrame:
    """Read a directory of CSV files that each have a header row.

    Columns map to the schema by position, ignoring header names. An empty, missing or malformed field
    becomes null without affecting the rest of the row.
    """
    reader = spark.read.schema(schema).options(
        header="true", recursiveFileLookup="true", **CSV_DIALECT
    )
    return reader.csv(path)


def read_users_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_users`, but add a ``position`` column that sorts rows by file name and line order."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    return read_users(spark, path).withColumn("position", position)


def restore_files(
    lines: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write captured lines (``file_name``, ``line_no``, ``line_text``) back to a directory of CSV files.

    Large files are split into chunks that each repeat the header, so no task writes more than
    ``lines_per_file`` lines. Chunks are numbered by original file name and line order.
    """
    non_blank = lines.filter(~is_blank("line_text")).withColumn(
        "piece", floor_div(F.col("line_no"), lines_per_file)
    )
    # One row per output file, so this is only as large as a directory listing.
    chunks = (
        non_blank.groupBy("file_name", "piece")
        .agg(F.min(F.struct("line_no", "line_text")).alias("first"))
        .withColumn(
            "file",
            F.format_string(
                "%09d", F.row_number().over(Window.orderBy("file_name", "piece"))
            ),
        )
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
    )
    needs_header = (F.col("line_no") == F.col("first.line_no")) & (
        F.col("line_no") > F.col("header.line_no")
    )
    (
        non_blank.join(chunks, ["file_name", "piece"])
        .select(
            "file",
            "line_no",
            F.concat_ws(
                "\n", F.when(needs_header, F.col("header.line_text")), "line_text"
            ),
        )
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
