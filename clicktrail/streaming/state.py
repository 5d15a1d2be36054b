"""State store configuration for streaming queries. Existing session settings always take precedence."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.skew import Salting, find_hot_keys
from clicktrail.session import is_local
from clicktrail.sources.files import Folder

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SALTING_FILE = "salting.json"

# Cap the salt count, since each purchase by a hot user is replicated in state once per salt.
_MAX_SALTS = 256

_CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

# Use RocksDB because deduplication keys and buffered clicks can outgrow the JVM heap.
_STATE_SETTINGS = {
    PROVIDER_KEY: ROCKSDB_PROVIDER,
    # These are allocated off-heap per store, and a join has four stores per partition.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "32",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "2",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every store preallocates tens of megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted disk, Hadoop already checksums files, and the default file manager spawns a process per rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions for a new query. It is fixed once the checkpoint is created.

    Set ``spark.sql.shuffle.partitions`` before the first run if the cluster is expected to grow.
    """
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    if configured_count := spark.conf.get(conf_key, None):
        return int(configured_count)
    return cores if is_local(spark) else max(cores, int(spark.conf.get(conf_key)))


def build_state_settings(
    spark: SparkSession, checkpoint: str, large_batches: bool = False
) -> dict[str, str]:
    """Build the state store settings for a query. ``large_batches`` can safely change between runs.

    Small batches use changelog checkpointing: only the changes are uploaded, but they stay in every store's write
    buffers and are replayed one by one when a store is reloaded. Large batches flush the buffers and upload a
    snapshot, so only the stores of running tasks hold rows in memory, and reloading a store just copies files.
    """
    storage_settings = (
        _MOUNTED_DISK_SETTINGS if Folder(spark, checkpoint).is_mounted() else {}
    )
    return {
        **_STATE_SETTINGS,
        **storage_settings,
        _CHANGELOG_KEY: str(not large_batches).lower(),
        "spark.sql.shuffle.partitions": str(get_state_partition_count(spark)),
    }


def find_hot_users(events: DataFrame) -> list[int]:
    """Return the IDs of users who each have at least one state partition's share of the events."""
    return find_hot_keys(
        events, "user_id", one_in=get_state_partition_count(events.sparkSession)
    )


def load_or_create_salting(
    spark: SparkSession, checkpoint: str, get_hot_users: Callable[[], Sequence[int]]
) -> Salting:
    """Load a query's salting, creating it on the first run. It is saved with the checkpoint, whose state depends on it."""
    folder = Folder(spark, checkpoint)
    if _SALTING_FILE not in folder.names():
        # Use more salts than partitions to reduce skew when several salts hash to the same partition.
        num_salts = min(3 * get_state_partition_count(spark) // 2, _MAX_SALTS)
        folder.write_note(
            _SALTING_FILE,
            json.dumps({"users": sorted(get_hot_users()), "salts": num_salts}),
        )
    return Salting(**json.loads(folder.read_note(_SALTING_FILE)))
