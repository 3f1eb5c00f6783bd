import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterledger.llm.hard_negatives import mine_hard_negatives, quantize_vectors
from meterledger.llm.hilbert import hilbert_index
from meterledger.llm.vector_blocks import VectorBlocks
from meterledger.llm.zone_maps import FLOAT64_EXACT_LIMIT, TopKSpec
from tests.helpers import to_multiset, sum_node_rows, collect_plan_metrics
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def generate_embeddings(
    seed: int, count: int, dimensions: int, labels: int = 4
) -> list[tuple]:
    rng = np.random.default_rng(seed)
    return [
        (n, int(rng.integers(labels)), rng.normal(0, 0.4, dimensions).tolist())
        for n in range(count)
    ]


def brute_force_triplets(
    candidates, anchors, positives=5, negatives=3, percent=(50, 95), scale=256
) -> Counter:
    def quantize_valid_rows(rows):
        valid_rows = [
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[2])
        ]
        return {
            (vec_id, label, tuple(math.floor(scale * x) for x in vector))
            for vec_id, label, vector in valid_rows
        }

    triplets = Counter()
    rows = quantize_valid_rows(candidates)
    for anchor_id, anchor_label, anchor_vector in quantize_valid_rows(anchors):
        scored = [
            (sum(map(math.prod, zip(anchor_vector, vector))), vec_id, label)
            for vec_id, label, vector in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == anchor_label][
            :positives
        ]:
            in_range = [
                r
                for r in ranked
                if r[2] != anchor_label
                and percent[0] * pos_score <= 100 * r[0] <= percent[1] * pos_score
            ]
            for rank, (neg_score, neg_id, _) in enumerate(in_range[:negatives], 1):
                triplets[anchor_id, pos_id, rank, neg_id, pos_score, neg_score] += 1
    return triplets


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_triplets_match_brute_force_including_edge_cases(spark):
    rows = generate_embeddings(1, 400, 6)
    invalid_rows = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (901, 1, None)]
    invalid_rows += [
        (902 + n, 1, [1.0, value])
        for n, value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    edge_cases = [
        (910, 1, []),
        (911, 2, [0.0] * 6),
        (912, 1, [0.7]),
        (913, 2, [0.1] * 300),
        (914, 77, [0.3] * 6),
    ]
    edge_cases += [
        (915, 88, [1.0] * 6),
        (916, 88, [-1.0] * 6),
        (-(2**63), 0, [900.0] * 6),
        (2**63 - 1, 0, [-0.2] * 6),
    ]
    rows += [
        *invalid_rows,
        *edge_cases,
        *rows[:20],
        (3, 2, [0.5] * 6),
        (3, 0, [0.4] * 6),
    ]
    anchors = [
        *rows[::4],
        *invalid_rows,
        *edge_cases,
        *rows[-2:],
        (5_000, 3, [0.2] * 400),
    ]
    conflicting_df = with_conflicting_columns(
        create_embeddings_df(spark, rows)
    ).withColumns(
        {
            name: F.lit("mine")
            for name in ("vector", "position", "digest", "anchor_id", "score", "rank")
        }
    )
    expected = brute_force_triplets(rows, anchors)
    assert len(expected) > 1_000 and {910, 5_000} < {
        anchor_id for anchor_id, *_ in expected
    }
    assert (
        to_multiset(
            mine_hard_negatives(
                conflicting_df, create_embeddings_df(spark, anchors), block_rows=16
            )
        )
        == expected
    )


def test_handles_ties_and_skew_across_many_segments(spark):
    rows = [
        (n, label, vector if n % 3 else [0.6, 0.3])
        for n, label, vector in generate_embeddings(2, 900, 2, labels=2)
    ]
    rows = [(n, label if vector[1] > 0 else 5, vector) for n, label, vector in rows]
    params = {"positives": 2, "negatives": 4, "percent": (0, 100), "scale": 8}
    triplets_df = mine_hard_negatives(
        create_embeddings_df(spark, rows),
        create_embeddings_df(spark, rows[:300]),
        **params,
        block_rows=8,
        segment_components=100,
    )
    assert to_multiset(triplets_df) == brute_force_triplets(rows, rows[:300], **params)


def test_heavily_duplicated_vector_does_not_skew_segments(spark):
    rows = [
        (n, 0, vector if n % 2 else [0.1, 0.1])
        for n, _, vector in generate_embeddings(3, 4_000, 2)
    ]
    index = VectorBlocks(
        quantize_vectors(create_embeddings_df(spark, rows), 256),
        block_rows=50,
        segment_components=800,
    )
    sizes = [
        size
        for _, size in index.blocks.groupBy("segment")
        .agg(F.sum(F.size("ids")))
        .collect()
    ]
    assert sum(sizes) == 4_000 and max(sizes) < 700


@pytest.mark.parametrize(
    ("same_label", "floor", "ceiling"),
    [(True, -FLOAT64_EXACT_LIMIT, FLOAT64_EXACT_LIMIT), (False, -50_000, -49_000)],
)
def test_zone_maps_prune_most_blocks_and_segments(spark, same_label, floor, ceiling):
    rows = [
        (n, int(x > 0), [x, y, *(0.01 * z for z in rest)])
        for n, _, (x, y, *rest) in generate_embeddings(4, 8_000, 8)
    ]
    index = VectorBlocks(
        quantize_vectors(create_embeddings_df(spark, rows), 256),
        block_rows=20,
        segment_components=4_000,
    )
    anchor_df = spark.sql(
        f"""SELECT -1L AS anchor_id, 0L AS digest, 1L AS label, array(256L, 20L) AS vector,
                   array({floor}L) AS floors, array({ceiling}L) AS ceilings"""
    )
    spec = TopKSpec(3, same_label)
    num_blocks = index.routes(anchor_df, spec).agg(F.sum(F.size("blocks"))).first()[0]
    result_df = index.search(anchor_df, spec)
    assert (
        0 < num_blocks < 400 / 10
        and 0
        < sum_node_rows(collect_plan_metrics(result_df), "scan", "vectors")
        < 400 / 2
    )

    scores = [
        (256 * math.floor(256 * v[0]) + 20 * math.floor(256 * v[1]), n, label)
        for n, label, v in rows
    ]
    in_range = [
        (-score, n)
        for score, n, label in scores
        if floor <= score <= ceiling and (label == 1) == same_label
    ]
    assert (
        to_multiset(result_df.select(-F.col("score"), "vec_id"))
        == to_multiset(sorted(in_range)[:3])
        and len(in_range) > 3
    )


def test_positive_search_prunes_blocks_by_label_regardless_of_vector_distribution(
    spark,
):
    vectors_df = quantize_vectors(
        create_embeddings_df(spark, generate_embeddings(6, 4_000, 32, labels=10)), 256
    )
    index = VectorBlocks(vectors_df, block_rows=20, segment_components=12_800)
    anchor_df = vectors_df.where("vec_id = 0").selectExpr(
        "vec_id AS anchor_id",
        "0L AS digest",
        "label",
        "vector",
        f"array({-FLOAT64_EXACT_LIMIT}) floors",
        f"array({FLOAT64_EXACT_LIMIT}) ceilings",
    )
    num_segments, num_blocks = (
        index.routes(anchor_df, TopKSpec(5, True))
        .agg(F.count("*"), F.sum(F.size("blocks")))
        .first()
    )
    assert index.segments == 10 and num_segments <= 3 and 15 < num_blocks < 200 / 7


def test_empty_input_returns_no_rows(spark):
    embeddings_df = create_embeddings_df(spark, generate_embeddings(5, 9, 3))
    empty_df = create_embeddings_df(spark, [])
    assert (
        mine_hard_negatives(empty_df, embeddings_df).collect()
        == mine_hard_negatives(embeddings_df, empty_df).collect()
        == []
    )


def test_rejects_precision_loss_and_invalid_percent_range(spark):
    large_values_df = create_embeddings_df(spark, [(1, 0, [1e30]), (2, 0, [-1e30])])
    with pytest.raises(Exception, match="smaller scale"):
        mine_hard_negatives(large_values_df, large_values_df)
    with pytest.raises(ValueError):
        mine_hard_negatives(large_values_df, large_values_df, percent=(95, 50))
