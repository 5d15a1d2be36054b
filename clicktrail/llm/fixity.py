"""Audit replicas of WARC files using Merkle trees.

The leaves of a file's tree are its records. Records that start in the same byte range are hashed, in order, into
a level 0 node, adjacent nodes into a node of the next level, and so on up to the root. Replicas that agree on a
node's hash agree on every byte below it. The audit therefore compares roots, descends only into mismatched
subtrees, and compares individual records only in the mismatched ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.warc import hash_records
from clicktrail.sources.files import materialize


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Bytes per range, children per node, and the level of the root, which combines all remaining nodes."""

    range_bytes: int = 2**15
    fanout: int = 16
    height: int = 4


def build_merkle_trees(
    records: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Return every node of every file's tree: ``replica``, ``file``, ``level``, ``node``, ``hash`` and ``sound``.

    ``sound`` is true if all records below the node pass their integrity checks. Ranges in which no record starts
    have no node.
    """

    def build_level(nodes: DataFrame, level: int) -> DataFrame:
        children = F.sort_array(
            F.collect_set(F.format_string("%020d:%s", "node", "hash"))
        )
        digest = F.sha2(F.concat_ws(" ", F.lit(str(level)), children), 256)
        return (
            nodes.groupBy(
                "replica", "file", _parent_node(level, config).alias("parent")
            )
            .agg(digest.alias("hash"), F.min("sound").alias("sound"))
            .select(
                "replica",
                "file",
                F.lit(level).alias("level"),
                F.col("parent").alias("node"),
                "hash",
                "sound",
            )
        )

    # Scan the records once and materialize the much smaller set of ranges. All higher levels reuse one shuffle of it.
    ranges = materialize(
        build_level(records.withColumnRenamed("offset", "node"), 0)
    ).repartition("replica", "file")
    return reduce(
        DataFrame.union,
        accumulate(range(1, config.height + 1), build_level, initial=ranges),
    )


def find_mismatched_ranges(
    trees: DataFrame, num_replicas: int, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Search top-down for the ``file`` and ``node`` of ranges that are missing, different or corrupt in any replica."""
    all_match = (
        (F.count("*") == num_replicas)
        & (F.size(F.collect_set("hash")) == 1)
        & F.min("sound")
    )
    mismatched = None
    for level in range(config.height, -1, -1):
        nodes = trees.filter(F.col("level") == level)
        if mismatched is not None:
            nodes = _filter_by_parent(
                nodes, mismatched, _parent_node(level + 1, config)
            )
        mismatched = (
            nodes.groupBy("file", "node")
            .agg(all_match.alias("agreed"))
            .filter(~F.col("agreed"))
            .drop("agreed")
        )
    return mismatched


def audit_replicas(
    archives: DataFrame,
    replicas: Sequence[str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Find faults in files given as ``replica``, ``file`` and ``content`` or ``uri``. Unlisted replicas are ignored.

    For each file and replica, the result has the ``root`` hash (null if the file is missing) and either one row with
    ``status`` set to ``intact``, or one row per faulty record with its ``record_id``, ``offset`` and ``length``:

    =========== ===========================================================================================
    ``corrupt`` The record fails its own integrity checks.
    ``altered`` The record is valid, but differs from the version that most replicas have.
    ``missing`` The replica lacks a record that at least half have. Offset and length come from the others.
    ``extra``   Fewer than half of the replicas that have the file have this record.
    ``moved``   The record is correct, but a change earlier in the file has shifted its offset.
    =========== ===========================================================================================

    ``restore_from`` is a replica with the correct version. Ties are broken by the order of ``replicas``. Duplicate
    rows count once, and null or empty content is reported as corrupt.
    """
    replicas = list(dict.fromkeys(replicas))
    records = materialize(
        hash_records(archives.filter(F.col("replica").isin(replicas)))
    )
    trees = materialize(build_merkle_trees(records, config))
    roots = trees.filter(F.col("level") == config.height).groupBy("file")
    files = roots.agg(
        F.map_from_entries(F.collect_list(F.struct("replica", "hash"))).alias("roots")
    )
    mismatched_ranges = find_mismatched_ranges(trees, len(replicas), config)
    candidate_records = _filter_by_parent(
        records, mismatched_ranges, F.floor(F.col("offset") / config.range_bytes)
    )
    faults = _classify_replica_faults(
        _collect_record_versions(candidate_records, replicas).join(files, "file"),
        replicas,
    )
    return (
        files.withColumn("replica", F.explode(F.lit(replicas)))
        .select("file", "replica", F.col("roots")[F.col("replica")].alias("root"))
        .join(faults, ["file", "replica"], "left")
        .fillna({"status": "intact"})
    )


def _parent_node(level: int, config: MerkleTreeConfig) -> Column:
    """Return the parent at ``level`` of a ``node`` one level below. For a record, ``node`` is its byte offset."""
    width = (
        2**62
        if level == config.height
        else config.fanout if level else config.range_bytes
    )
    return F.floor(F.col("node") / width)


def _filter_by_parent(
    df: DataFrame, parent_nodes: DataFrame, parent: Column
) -> DataFrame:
    return df.withColumn("parent", parent).join(
        parent_nodes.toDF("file", "parent"), ["file", "parent"], "left_semi"
    )


def _collect_record_versions(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Collect each replica's version of a record. Corrupt records take the id of a valid one at the same offset."""
    trusted_id = F.when(F.col("sound"), F.col("record_id"))
    resolved_id = F.coalesce(
        trusted_id,
        F.min(trusted_id).over(Window.partitionBy("file", "offset")),
        "record_id",
    )
    occurrence = F.row_number().over(
        Window.partitionBy("file", "name", "replica").orderBy("offset", "hash")
    )
    rank = F.array_position(F.lit(replicas), F.col("replica")).alias("rank")
    return (
        records.distinct()
        .withColumn("record_id", resolved_id)
        .withColumn("name", F.coalesce("record_id", F.col("offset").cast("string")))
        .withColumn("repeat", occurrence)
        .groupBy("file", "name", "record_id", "repeat")
        .agg(
            F.collect_list(
                F.struct(rank, "replica", "offset", "length", "sound", "hash")
            ).alias("versions")
        )
    )


def _classify_replica_faults(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Select the consensus version of each record and classify how each replica differs from it."""

    def build_sort_key(version: Column) -> Column:
        same_hash = F.filter("versions", lambda other: other["hash"] == version["hash"])
        same_offset = F.filter(
            same_hash, lambda other: other["offset"] == version["offset"]
        )
        return F.struct(
            version["sound"],
            F.size(same_hash),
            F.size(same_offset),
            -version["rank"],
            version.alias("version"),
        )

    actual, expected = F.col("own"), F.col("right")
    is_extra = 2 * F.size("versions") < F.size("roots")
    is_restorable = expected["sound"] & ~is_extra
    is_file_missing = ~F.map_contains_key("roots", F.col("replica"))
    status = (
        F.when(actual.isNull(), F.when(is_restorable | is_file_missing, "missing"))
        .when(~actual["sound"], "corrupt")
        .when(is_extra, "extra")
        .when(actual["hash"] != expected["hash"], "altered")
        .when(actual["offset"] != expected["offset"], "moved")
    )
    return (
        records.withColumn(
            "right", F.array_max(F.transform("versions", build_sort_key))["version"]
        )
        .withColumn("replica", F.explode(F.lit(replicas)))
        .withColumn(
            "own",
            F.get(
                F.filter(
                    "versions", lambda version: version["replica"] == F.col("replica")
                ),
                0,
            ),
        )
        .select(
            "file",
            "replica",
            status.alias("status"),
            "record_id",
            *[
                F.coalesce(actual, expected)[name].alias(name)
                for name in ("offset", "length")
            ],
            F.when(is_restorable, expected["replica"]).alias("restore_from"),
        )
        .filter(F.col("status").isNotNull())
    )
