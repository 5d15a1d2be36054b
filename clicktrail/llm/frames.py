"""Shared DataFrame helpers for lookup joins, bounding group sizes and labelling connected components."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.llm.arrays import offsets_from_keys
from clicktrail.operators.components import connected_components
from clicktrail.operators.skew import look_up, with_group_totals
from clicktrail.sources.files import materialize

TEXT_KEY = ["text_hash", "text_check"]
TILE_KEY = ["bucket", "low_part", "high_part"]


def text_key(column: str) -> dict[str, Column]:
    """Build a 96-bit join key from two hashes of a text. Unlike an id, it is never null and duplicates share it."""
    text = F.coalesce(column, F.lit(""))
    return dict(zip(TEXT_KEY, (F.xxhash64(text), F.crc32(text))))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same name."""
    return _restore_names(df, _flatten_last_struct(df.select("*", struct_col)))


def join_lookup(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    *output_cols: Column | str,
    unpack: bool = False,
) -> DataFrame:
    """Left join a materialized lookup table on ``keys`` and add ``output_cols``, computed from nulls if unmatched.

    The first key must be an integer; its hot values are salted. Entries of ``keys`` that are not columns of
    ``lookup_df`` are only passed through for use in ``output_cols``. Output columns replace existing columns with
    the same name, and no other column of ``df`` can cause a name collision. With ``unpack``, the single output
    column is a struct whose fields are added instead.
    """
    positional_names = _places(df)
    keyed_df = df.select("*", *keys.values()).toDF(*positional_names, *keys)
    joined_df = look_up(
        keyed_df, lookup_df, [key for key in keys if key in lookup_df.columns]
    )
    extended_df = joined_df.select(*positional_names, *output_cols)
    return _restore_names(
        df, _flatten_last_struct(extended_df) if unpack else extended_df
    )


def assign_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Split the ``node`` rows of each ``bucket`` into ``parts`` of about ``part_size`` rows, with one tile per part.

    A tile is identified by the ``TILE_KEY`` columns. Single-member buckets are dropped.
    """
    sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    # Materialize the sizes so that the join has two plain inputs and AQE can split a skewed bucket.
    sizes = materialize(
        sizes.select("bucket", _num_parts(F.col("count"), part_size).alias("parts"))
    )
    return members.join(sizes, "bucket").withColumns(
        dict.fromkeys(["part", *TILE_KEY[1:]], _assign_part("parts"))
    )


def assign_pairwise_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Like :func:`assign_tiles`, but add a tile per pair of parts, so that any two members of a bucket share a tile.

    The exception is pairs of ``settled`` members, which need no comparison. They go in separate parts, so a bucket's
    cost is its size times the number of unsettled members rather than quadratic. ``part`` is the member's own part.
    """
    settled = F.col("settled")
    open_parts = F.col("open_parts")
    settled_parts = F.col("settled_parts")
    sizes = members.groupBy("bucket").agg(
        _num_parts(F.count_if(~settled), part_size).alias("open_parts"),
        _num_parts(F.count_if(settled), part_size).alias("settled_parts"),
    )
    num_partners = F.when(settled, open_parts).otherwise(open_parts + settled_parts)
    return (
        members.join(materialize(sizes.filter(open_parts > 0)), "bucket")
        .withColumn(
            "part",
            F.when(settled, open_parts + _assign_part("settled_parts")).otherwise(
                _assign_part("open_parts")
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .drop("settled", "open_parts", "settled_parts", "partner")
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``kernel(batch, offsets)`` on batches of complete groups, where ``offsets`` marks the group boundaries.

    The keys must be numeric and non-null, and the caller must bound the group sizes.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = get_group_offsets(batch)
            pending = [batch[offsets[-2] :]]
            if len(offsets) > 2:
                yield from kernel(batch[: offsets[-2]], offsets[:-1])
        for batch in pending:
            yield from kernel(batch, get_group_offsets(batch))

    def get_group_offsets(batch: pa.RecordBatch):
        return offsets_from_keys(*(batch[key].to_numpy() for key in keys))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` to each ``node``: the minimum ``least_id`` in its connected component."""
    nodes_with_root = nodes.join(
        connected_components(edges), "node", "left"
    ).withColumn("parent", F.coalesce("parent", "node"))
    return with_group_totals(
        nodes_with_root,
        ["parent"],
        ["node"],
        {"component_id": (F.min, F.col("least_id"))},
    ).drop("parent")


def _num_parts(member_count: Column, part_size: int) -> Column:
    return F.ceil(member_count / part_size).cast("int")


def _assign_part(num_parts_col: str) -> Column:
    """Assign a node to a part by hash. The hash includes the bucket, so assignments are independent across buckets."""
    return F.pmod(F.hash("node", "bucket"), F.col(num_parts_col))


def _places(df: DataFrame) -> list[str]:
    return [f"_{index}" for index in range(len(df.columns))]


def _flatten_last_struct(df: DataFrame) -> DataFrame:
    """Rename the columns by position and expand the last one, a struct, into its fields."""
    *positional_names, struct_name = _places(df)
    return df.toDF(*positional_names, struct_name).select(
        *positional_names, f"{struct_name}.*"
    )


def _restore_names(df: DataFrame, extended_df: DataFrame) -> DataFrame:
    """Rename the leading columns of ``extended_df`` to match ``df``. Added columns replace same-named ones in place."""
    added_cols = {
        name.lower(): F.col(name) for name in extended_df.columns[len(df.columns) :]
    }
    restored_cols = [
        added_cols.pop(name.lower(), F.col(positional_name).alias(name))
        for positional_name, name in zip(_places(df), df.columns)
    ]
    return extended_df.select(*restored_cols, *added_cols.values())
