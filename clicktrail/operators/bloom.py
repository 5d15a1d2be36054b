"""A split-block Bloom filter stored as a table, so that it scales beyond a single machine.

Each row holds one block of eight 64-bit words. A key hashes to one block and sets one bit in each of its
words. Building the filter is thus an aggregation, and probing it is a join.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.files import Folder

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_COUNT_FILE = "_block_count"

# Two bytes per key, which gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32


@dataclass(frozen=True)
class BloomTable:
    """A persisted Bloom filter for set membership tests with no false negatives."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, df: DataFrame, key: str, path: str, keys_per_block: int = KEYS_PER_BLOCK
    ) -> "BloomTable":
        """Build a filter from the non-null values of the ``key`` column and write it to a new table at ``path``."""
        keys = df.select(key).dropna()
        block_count = max(
            1,
            math.ceil(
                keys.agg(F.approx_count_distinct(key)).first()[0] / keys_per_block
            ),
        )
        words = [F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS]
        keys.groupBy(_block(key, block_count).alias("block")).agg(*words).write.parquet(
            path
        )
        Folder(df.sparkSession, path).write_note(_BLOCK_COUNT_FILE, str(block_count))
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        """Load the filter stored at ``path``."""
        schema = ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS])
        return cls(
            spark.read.schema(schema).parquet(path),
            int(Folder(spark, path).read_note(_BLOCK_COUNT_FILE)),
        )

    def certainly_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        all_bits_set = reduce(
            and_,
            [
                self.blocks[word].bitwiseAND(_bit_mask(key, word)) != 0
                for word in _WORD_COLUMNS
            ],
        )
        in_block = self.blocks["block"] == _block(key, self.block_count)
        return df.join(self.blocks, in_block & all_bits_set, "left_anti")


def _block(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_mask(key: str, word: str) -> Column:
    position = F.pmod(F.xxhash64(F.xxhash64(key), F.lit(word)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
