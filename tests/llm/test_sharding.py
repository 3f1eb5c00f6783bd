import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from meterledger.llm.queries import shard_places
from meterledger.llm.sharding import assign_shards, split_into_ranges, write_shards
from tests.llm.corpus import (
    create_documents_df,
    records,
    read_stored_rows,
    with_conflicting_columns,
)


def shard_sizes(assignments: list[dict], n_shards: int) -> list[int]:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [
        sum(row["size"] for row in assignments if row["shard"] == shard)
        for shard in range(n_shards)
    ]


def test_splits_hot_key_across_shards_and_colocates_small_groups(spark):
    rng = random.Random(1)
    texts = [f"{n} " + "x" * int(rng.lognormvariate(4, 1)) for n in range(8000)]
    rows = list(enumerate(texts + texts[:4000] + ["the same text " * 7] * 6000))
    assignments = records(assign_shards(create_documents_df(spark, rows), shards=5))
    sizes = shard_sizes(assignments, 5)
    assert len(assignments) == len(rows) and max(sizes) < 1.04 * min(sizes)
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in assignments}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        rows[-1][1]
    ]


def test_ranges_are_bounded_in_bytes_and_rows(spark):
    key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.xxhash64("id"))
    size = (
        F.when(F.col("id") % 3 == 0, 1)
        .when(F.col("id") == 1, 5_000_000)
        .otherwise(1000)
    )
    ranges = split_into_ranges(
        spark.range(30_000).select(key.alias("key"), size.alias("size")), 8, 200_000
    )
    assert (
        ranges.rows.sum() == 30_000 and (ranges.least[1:] > ranges.greatest[:-1]).all()
    )
    assert ranges.size[ranges.rows > 1].max() <= 400_000 and ranges.rows.max() < 2000


def test_preserves_columns_for_edge_case_rows(spark, awkward_rows):
    assignments = records(
        assign_shards(
            with_conflicting_columns(create_documents_df(spark, awkward_rows)), shards=3
        )
    )
    shard_sizes(assignments, 3)
    assert Counter(
        (row["doc_id"], row["size"], row["key"], row["place"]) for row in assignments
    ) == Counter(
        (doc_id, len((text or "").encode()) + 1, "mine", "mine")
        for doc_id, text in awkward_rows
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = records(
        assign_shards(
            create_documents_df(spark, [(n, str(n)) for n in range(count)]), shards=8
        )
    )
    assert sorted(shard_sizes(assignments, 8), reverse=True) == [2] * count + [0] * (
        8 - count
    )


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents_df(spark, [(n, f"text {n}") for n in range(40)]), shards=2
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(
        spark.read.parquet(str(tmp_path / "shards"))
        .select(sharded_df.columns)
        .collect()
    ) == sorted(sharded_df.collect())


def test_query_balances_shards_on_full_table(spark, snapshot_dir):
    assignments = records(shard_places(spark, snapshot_dir))
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_stored_rows(snapshot_dir)
    )
    sizes = shard_sizes(assignments, 8)
    assert max(abs(size - sum(sizes) / 8) for size in sizes) <= max(
        row["size"] for row in assignments
    )


def test_shards_match_global_sort_and_split_except_at_boundaries(spark):
    rows = [(n, f"{n} " * (1 + n % 50)) for n in range(6_000)]
    assignments = records(
        assign_shards(create_documents_df(spark, rows), shards=4).withColumn(
            "order", F.xxhash64("text")
        )
    )
    sorted_rows = sorted(assignments, key=lambda row: row["order"])
    assert sorted_rows == sorted(
        assignments, key=lambda row: (row["shard"], row["slot"])
    )
    total_size = sum(row["size"] for row in assignments)
    for row, cumulative_size in zip(
        sorted_rows, accumulate(row["size"] for row in sorted_rows)
    ):
        assert (
            row["shard"] - 0.02
            <= 4 * cumulative_size / total_size
            <= row["shard"] + 1.02
        )
