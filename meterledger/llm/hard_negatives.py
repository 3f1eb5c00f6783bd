"""Hard negative mining for embedding models: find rows with a different label that score close to a positive.

The top-scoring candidates are often mislabelled positives, so a negative must score a margin below the
positive it is paired with (Moreira et al., 2024). The search is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.numbers import is_finite
from meterledger.llm.blocks import written
from meterledger.llm.vector_blocks import (
    ANCHOR_KEY,
    BLOCK_ROWS,
    SEGMENT_COMPONENTS,
    VectorBlocks,
)
from meterledger.llm.zone_maps import FLOAT64_EXACT_LIMIT, TopKSpec


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = 256,
    block_rows: int = BLOCK_ROWS,
    segment_components: int = SEGMENT_COMPONENTS,
) -> DataFrame:
    """Return (anchor, positive, negative) training triplets.

    The output columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Both inputs need integer ``vec_id`` and ``label`` columns and an ``embedding``.

    A score is the inner product of two vectors from ``quantize_vectors``. Candidates are ranked by descending
    score, with ties broken by ascending id. An anchor's positives are its top candidates with the same label
    and a different id. For each positive, the negatives are the top candidates with a different label and id
    whose score is within the inclusive ``percent`` range of the positive's score. A positive with no negatives
    produces no rows, which is always the case if its score is below zero.

    Rows with a null id, label or embedding, or with a null or non-finite component, are dropped. Shorter
    embeddings, including empty ones, are zero-padded. Rows that are identical after quantization are
    deduplicated; rows that only share an id are not. Empty input gives empty output, and other columns are
    ignored. The job fails if components are large enough that a score could reach 2**53.

    Each task holds at most one segment of candidates and a few hundred anchors, regardless of vector or label
    skew. Zone maps prune blocks when the vectors are clustered or have few high-variance dimensions; otherwise
    an anchor scans the blocks with its label for positives, and all other blocks for negatives.
    """
    min_pct, max_pct = percent
    if min(positives, negatives, block_rows) < 1 or not 0 <= min_pct < max_pct <= 1_000:
        raise ValueError(
            "counts must be positive, and percent must rise within 0 to 1,000"
        )
    index = VectorBlocks(
        quantize_vectors(candidates, scale), block_rows, segment_components
    )
    anchor_vectors = (
        quantize_vectors(anchors, scale)
        .distinct()
        .withColumnRenamed("vec_id", "anchor_id")
    )
    queries = written(
        anchor_vectors.withColumn("digest", F.xxhash64("label", "vector")), "anchors"
    ).rows

    positive_queries = queries.withColumns(
        {
            "floors": F.array(F.lit(-FLOAT64_EXACT_LIMIT)),
            "ceilings": F.array(F.lit(FLOAT64_EXACT_LIMIT)),
        }
    )
    top_positives = index.search(
        positive_queries, TopKSpec(positives, same_label=True)
    ).where("score >= 0")
    anchor_positives = top_positives.groupBy(ANCHOR_KEY).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives")
    )
    anchor_positives = written(anchor_positives, "positives").rows

    def compute_bounds(formula: str) -> Column:
        return F.expr(f"transform(positives.score, score -> {formula})")

    score_bounds = {
        "floors": compute_bounds(f"({min_pct} * score + 99) div 100"),
        "ceilings": compute_bounds(f"{max_pct} * score div 100"),
    }
    negative_queries = (
        queries.join(anchor_positives, ANCHOR_KEY)
        .withColumns(score_bounds)
        .drop("positives")
    )
    triplets = index.search(
        negative_queries, TopKSpec(negatives, same_label=False)
    ).join(anchor_positives, ANCHOR_KEY)
    positive = F.get("positives", F.col("window").cast("int"))
    return triplets.select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id``, ``label`` and ``vector`` for valid rows, mapping each component x to ``floor(scale * x)``."""
    column_types = {"vec_id": "long", "label": "long", "embedding": "array<double>"}
    typed_df = df.select(
        [
            F.col(name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ]
    )
    valid_df = typed_df.dropna().where(F.forall("embedding", is_finite))
    return valid_df.select(
        "vec_id",
        "label",
        F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"),
    )
