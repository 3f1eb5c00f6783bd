"""Readings stored as a Spark table bucketed by property.

All readings of a property are in one bucket, so a join to properties shuffles only the property side,
and a query for selected properties scans only their buckets. Spark's built-in bucket pruning supports
only a single key column, so the table is also partitioned by bucket::

    history/_layout.json
    history/bucket=17/part-00017-...parquet

A bucket cannot be split across tasks. Skewed properties are therefore salted: their readings are split
into *stripes* that hash to different buckets, and the property row is replicated per stripe for joins.

Other readings can be repartitioned to match the buckets. Spark preserves that partitioning through a
union, so an aggregation over both, such as a set difference or deduplication, does not shuffle the
bucketed rows.
"""

import json
import math
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterledger.functions.dates import month_start
from meterledger.schemas import (
    DATE,
    INT,
    LONG,
    METER_KEY,
    PROPERTY_KEY,
    READING,
    nullable_columns,
)
from meterledger.sources.folders import Folder
from meterledger.sources.frames import create_small_df

BUCKET_KEY = [*PROPERTY_KEY, "stripe"]
BUCKETED_READING = StructType(
    [*READING, *nullable_columns(stripe=INT, month=DATE, bucket=INT)]
)
LAYOUT_FILE = "_layout.json"

# Each bucket is one file and one task, which holds all its rows to deduplicate and sort them. The minimum
# count limits a small selection to a few percent of any table, and the maximum is Spark's limit.
ROWS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 128
MOST_BUCKETS = 100_000
# A stripe is small relative to a bucket, to keep buckets balanced, but fits years of a typical property's data.
STRIPES_PER_BUCKET, LEAST_STRIPE_ROWS = 16, 5_000
# A layout is reused until the required bucket count, or a property's stripe count, grows beyond this factor.
MAX_GROWTH_FACTOR = 2
# Parquet skips whole pages, so each file needs enough pages to allow pruning by month.
PAGES_PER_FILE, PAGE_ROWS = 32, (200, 20_000)


@dataclass(frozen=True)
class Layout:
    """Bucketing and salting parameters. ``crowded`` pairs each skewed property's hash with its stripe count.

    Each skewed property exceeds one stripe, so there are at most ``STRIPES_PER_BUCKET`` of them per bucket.
    """

    buckets: int
    crowded: list[list[int]]
    page_rows: int

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        buckets: int | None = None,
        least_stripe_rows: int = LEAST_STRIPE_ROWS,
    ) -> "Layout":
        """Compute a layout that distributes the readings evenly. Only the key columns are read."""
        row_count = readings.count()
        if buckets is None:
            buckets = min(
                max(math.ceil(row_count / ROWS_PER_BUCKET), LEAST_BUCKETS), MOST_BUCKETS
            )
        if not 0 < buckets <= MOST_BUCKETS:
            raise ValueError(f"a table has from 1 to {MOST_BUCKETS} buckets")
        stripe_rows = max(
            math.ceil(row_count / (buckets * STRIPES_PER_BUCKET)), least_stripe_rows
        )
        counts_df = readings.groupBy(_property_hash()).agg(
            F.ceil(F.count("*") / stripe_rows).alias("stripes")
        )
        skewed_keys = sorted(map(list, counts_df.where("stripes > 1").collect()))
        return cls(
            buckets,
            skewed_keys,
            min(
                max(row_count // (buckets * PAGES_PER_FILE), PAGE_ROWS[0]), PAGE_ROWS[1]
            ),
        )

    def suffices_for(self, target: "Layout") -> bool:
        """Check that the bucket and stripe counts of ``target`` are within ``MAX_GROWTH_FACTOR`` of this layout's."""
        stripe_counts = dict(self.crowded)
        exceeds_limit = (
            required > MAX_GROWTH_FACTOR * stripe_counts.get(key, 1)
            for key, required in target.crowded
        )
        return target.buckets <= MAX_GROWTH_FACTOR * self.buckets and not any(
            exceeds_limit
        )

    def place(self, readings: DataFrame) -> DataFrame:
        """Add the ``stripe``, ``month`` and ``bucket`` columns to the readings."""
        return self._placed(self._striped(readings))

    def deal(self, salted_df: DataFrame) -> DataFrame:
        """Repartition salted readings into one partition per bucket, matching a scan of the table."""
        return salted_df.repartition(self.buckets, *BUCKET_KEY)

    def deal_distinct(self, readings: DataFrame) -> DataFrame:
        """Deduplicate the readings, add the bucketing columns and repartition by bucket.

        Duplicates hash to the same bucket, so one shuffle both repartitions and deduplicates. Only a skewed
        property can have enough duplicates to overload a task, so those are deduplicated beforehand.
        """
        if self.crowded:
            with_stripes_df = self._with_stripes(readings)
            is_skewed = F.col("stripes") > 1
            deduped_skewed_df = (
                with_stripes_df.where(is_skewed).select(READING.names).distinct()
            )
            readings = (
                with_stripes_df.where(~is_skewed)
                .select(READING.names)
                .unionByName(deduped_skewed_df)
            )
        return self._placed(self.deal(self._striped(readings)).distinct())

    def rows_per_bucket(self, readings: DataFrame) -> dict[int, int]:
        """Count the readings in each non-empty bucket."""
        return dict(self.place(readings).groupBy("bucket").count().collect())

    def spread(self, properties: DataFrame) -> DataFrame:
        """Replicate each row once per ``stripe`` of its property. Nearly all properties have one stripe."""
        stripe = F.explode(F.sequence(F.lit(0), F.col("stripes") - 1))
        return self._with_stripes(properties).select(
            *properties.columns, stripe.alias("stripe")
        )

    def buckets_of(self, properties: DataFrame) -> list[int]:
        """Return the sorted bucket IDs of the properties. Collects at most one row per bucket."""
        bucket_ids_df = (
            self.spread(properties.select(PROPERTY_KEY))
            .select(self._bucket())
            .distinct()
        )
        return sorted(bucket for (bucket,) in bucket_ids_df.collect())

    def _striped(self, readings: DataFrame) -> DataFrame:
        stripe = F.pmod(F.xxhash64(*READING.names), F.col("stripes")).cast("int")
        return self._with_stripes(readings).select(
            *READING.names, stripe.alias("stripe")
        )

    def _placed(self, salted_df: DataFrame) -> DataFrame:
        layout_columns = {
            "month": month_start("recorded_date"),
            "bucket": self._bucket(),
        }
        return salted_df.withColumns(layout_columns).select(BUCKETED_READING.names)

    def _with_stripes(self, df: DataFrame) -> DataFrame:
        skewed_df = create_small_df(
            df.sparkSession,
            self.crowded,
            nullable_columns(property_hash=LONG, stripes=INT),
        )
        joined_df = df.join(
            F.broadcast(skewed_df), _property_hash() == F.col("property_hash"), "left"
        )
        return joined_df.withColumn("stripes", F.coalesce("stripes", F.lit(1)))

    def _bucket(self) -> Column:
        """Compute the same bucket ID as Spark's bucketing, so each partition contains exactly one file."""
        return F.pmod(F.hash(*BUCKET_KEY), self.buckets)


@dataclass(frozen=True)
class Buckets:
    """Readings with their layout and one partition per bucket. ``rows`` has the ``BUCKETED_READING`` schema."""

    rows: DataFrame
    layout: Layout

    @classmethod
    def of(cls, readings: DataFrame, layout: Layout) -> "Buckets":
        return cls(layout.deal(layout.place(readings)), layout)

    def save(self, path: str) -> "Buckets":
        """Write the readings to a new folder, which is recognized as a bucketed table only once complete.

        Each file is sorted by month and meter, so date-filtered reads can skip other dates, and analyses
        can pack each meter's monthly readings together before shuffling.
        """
        spark = self.rows.sparkSession
        layout = self.layout
        folder = Folder(spark, path)
        writer = self.rows.write.format("parquet").option(
            "parquet.page.row.count.limit", layout.page_rows
        )
        writer = writer.partitionBy("bucket").bucketBy(layout.buckets, *BUCKET_KEY)
        writer.sortBy("month", *METER_KEY, "recorded_date").saveAsTable(
            _table_name(folder), path=folder.path
        )
        folder.add(LAYOUT_FILE, json.dumps(asdict(layout)))
        return self.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Buckets | None":
        """Open the bucketed table at ``path``, or return None if there is none.

        Spark reads bucketing metadata only from its catalog, so the folder is registered as an external
        table if it is not already. No metastore is required.
        """
        folder = Folder(spark, path)
        if not (folder.exists() and folder.has(LAYOUT_FILE)):
            return None
        layout = Layout(**json.loads(folder.read(LAYOUT_FILE)))
        name = _table_name(folder)
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({BUCKETED_READING.toDDL()}) USING parquet PARTITIONED BY (bucket) "
                f"CLUSTERED BY ({', '.join(BUCKET_KEY)}) INTO {layout.buckets} BUCKETS LOCATION :path",
                {"path": folder.path},
            )
        # The job that registered the table may have stopped before partition discovery finished.
        if spark.sql(f"SHOW PARTITIONS {name}").count() < len(folder.names()):
            spark.catalog.recoverPartitions(name)
        return cls(spark.table(name), layout)

    def where(self, condition: Column) -> "Buckets":
        return replace(self, rows=self.rows.where(condition))

    def near(self, properties: DataFrame) -> "Buckets":
        """Prune to the buckets of these properties. Files in other buckets are not even listed."""
        return self.where(in_buckets(self.layout.buckets_of(properties)))

    def absorb(self, readings: DataFrame) -> "Buckets":
        """Union the buckets with ``readings`` and deduplicate. Only ``readings`` are shuffled."""
        # Duplicates share a stripe, so drop them before repartitioning sends them all to one task.
        repartitioned_df = self.layout.deal(self.layout.place(readings.distinct()))
        return replace(self, rows=self.rows.unionByName(repartitioned_df).distinct())

    def join(self, properties: DataFrame, how: str) -> DataFrame:
        """Join to ``properties``, regardless of its size, without shuffling the readings."""
        return self.rows.join(self.layout.spread(properties), BUCKET_KEY, how)


@dataclass(frozen=True)
class History:
    """Stored readings: an optional bucketed part (``buckets``) and unbucketed rows loaded since (``loose``).

    Joining their union would shuffle every reading, so each part is joined separately.
    """

    loose: DataFrame
    buckets: Buckets | None = None

    @classmethod
    def of(cls, readings: "Readings") -> "History":
        return readings if isinstance(readings, History) else cls(readings)

    @property
    def rows(self) -> DataFrame:
        if self.buckets is None:
            return self.loose
        return self.buckets.rows.select(self.loose.columns).unionByName(self.loose)

    def where(self, condition: Column) -> "History":
        return History(
            self.loose.where(condition), self.buckets and self.buckets.where(condition)
        )

    def near(self, properties: DataFrame) -> "History":
        """Prune to a superset of these properties' readings, using null-safe key matching."""
        return History(self.loose, self.buckets and self.buckets.near(properties))

    def join(self, properties: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``properties`` on code and location. ``how`` must not keep unmatched properties."""
        joined_df = self.loose.join(properties, PROPERTY_KEY, how)
        if self.buckets is None:
            return joined_df
        return (
            self.buckets.join(properties, how)
            .select(joined_df.columns)
            .unionByName(joined_df)
        )


Readings = DataFrame | History


def in_buckets(bucket_ids: Collection[int]) -> Column:
    """Build a filter on bucket IDs. Uses a SQL string because ``isin`` makes one JVM call per value."""
    return (
        F.expr(f"bucket IN ({', '.join(map(str, sorted(bucket_ids)))})")
        if bucket_ids
        else F.lit(False)
    )


def _property_hash() -> Column:
    return F.xxhash64(*PROPERTY_KEY)


def _table_name(folder: Folder) -> str:
    return f"meterledger_readings_{sha256(folder.path.encode()).hexdigest()[:24]}"
