"""A Bloom filter built from one DataFrame, used to drop most rows of another before a shuffle.

The filter is itself a small DataFrame. Each of its rows is a block of a few 64-bit lanes, and a key sets
one bit in every lane of one block (Putze, Sanders and Singler, 2007). An aggregation builds it and a
broadcast join probes it. Spark's built-in runtime filters do not help here: they apply only to plain
equi-joins, and only below a size at which the join is cheap anyway.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LANES, LANE_BITS = 4, 64
# Number of hash bits used to select one bit within a lane.
HASH_BITS_PER_LANE = 6
# Sixteen bits per row give a false positive rate of about 1 in 250.
BITS_PER_ROW = 16
# Caps the broadcast at 32 MB of bits, enough for 16 million rows at the target false positive rate.
MAX_BLOCKS = 1 << 20

_HASH, _BLOCK = "bloom_hash", "bloom_block"
_LANE_NAMES = [f"bloom_lane_{lane}" for lane in range(LANES)]


@dataclass(frozen=True)
class BloomFilter:
    """A split block Bloom filter with ``blocks`` blocks. ``bits`` has one row per block with any bit set."""

    schema: StructType
    blocks: int
    bits: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, expected_rows: int, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Lazily build a filter over all columns of ``df``, sized for ``expected_rows``.

        Exceeding its capacity raises the false positive rate but never causes false negatives.
        """
        num_blocks = min(
            1 + expected_rows * BITS_PER_ROW // (LANES * LANE_BITS), max_blocks
        )
        lane_aggs = (
            F.bit_or(_lane_bitmask(lane)).alias(name)
            for lane, name in enumerate(_LANE_NAMES)
        )
        return cls(
            df.schema,
            num_blocks,
            _with_key_hash(df, df.schema, num_blocks).groupBy(_BLOCK).agg(*lane_aggs),
        )

    def possible_matches(self, df: DataFrame) -> DataFrame:
        """Return the rows that match on the filter's columns, plus some false positives, without shuffling ``df``.

        Equality follows set operation semantics: nulls are equal, as are NaNs, and 0.0 equals -0.0.
        """
        probed = _with_key_hash(df, self.schema, self.blocks).join(
            F.broadcast(self.bits), _BLOCK
        )
        for lane, name in enumerate(_LANE_NAMES):
            probed = probed.where(F.col(name).bitwiseAND(_lane_bitmask(lane)) != 0)
        return probed.select(df.columns)


def _with_key_hash(df: DataFrame, schema: StructType, num_blocks: int) -> DataFrame:
    """Add hash and block columns. Keys are cast because equal values of different types hash differently."""
    hashed = df.withColumn(
        _HASH, F.xxhash64(*(F.col(field.name).cast(field.dataType) for field in schema))
    )
    return hashed.withColumn(
        _BLOCK, F.shiftrightunsigned(_HASH, LANES * HASH_BITS_PER_LANE) % num_blocks
    )


def _lane_bitmask(lane: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftright({_HASH}, {lane * HASH_BITS_PER_LANE}) & {LANE_BITS - 1}))"
    )
