"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Count shingle frequencies across the corpus and sort each document's set from rarest to most frequent.
   Prune sets with too many shingles found nowhere else, since they cannot be similar to any other set.
2. Collapse identical sets into one node. For each prefix shingle and size class, pick a leader among the
   sets with that shingle in their prefix, and assign each node to the cell (candidate bucket) of each of
   its leaders. Similar sets always share a cell.
3. Search each cell with adaptive prefix filtering, using only sketches. Nodes that may be linked form a
   new cell; most nodes are filtered out.
4. Join the full sets to the new cells only. Each cell emits a spanning forest rather than all its pairs,
   and the forests are merged into connected components.

``similarity_join`` searches the same cells but returns the similar pairs, for when groups are not enough.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from meterledger.llm.blocks import (
    ROW_BITS,
    Block,
    BlockStore,
    MaterializeFn,
    working_tables,
    written,
)
from meterledger.llm.columns import select_id_and_text
from meterledger.llm.prefix_search import (
    IndexFactory,
    SketchIndex,
    bitmap_word_counts,
    find_local_components,
    exact_index,
    build_parity_bitmaps,
    find_similar_pairs,
    choose_sketch_lengths,
    compute_slack,
)
from meterledger.llm.words import Words, splitmix64
from meterledger.operators.bloom import BloomFilter
from meterledger.operators.components import connected_components
from meterledger.operators.joins import as_skew_join_side

SETS = (
    "row long, node long, doc_id long, n_shingles long, may_link boolean, digest long, second_digest long, "
    "n_shared long, prefix array<long>, holders array<long>, sketch binary, bitmap binary, shingles binary"
)
SKETCHES = ["node", "n_shingles", "n_shared", "sketch", "bitmap"]
WHOLE_SETS = ["node", "n_shingles", "shingles"]
LINKS = "node long, links array<struct<partner: long, similarity: double>>"
DIGEST = ["digest", "second_digest"]
# Target maximum and minimum size of a stripe (a hash partition of a cell), and per-set overhead, all in shingles.
STRIPE_SHINGLES = 400_000
LEAST_STRIPE_SHINGLES = 5_000
SET_OVERHEAD = 50
# Number of sketches a stripe can hold in place of one full set.
SKETCHES_PER_SET = 4
# Each batch of nodes not connected to their leader costs two copies of the cell. This many batches are
# worth the cost for parallelism alone.
STRAY_BATCHES = 6


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size``.

    A document's set is its distinct word n-grams of length ``shingle`` after ASCII lowercasing; a shorter
    document is a single shingle. Two documents are linked if their exact Jaccard similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component. Shingles are 64-bit hashes.

    A null text or one with no words has an empty set and no links. Long texts are never truncated. Rows
    with duplicate ids are treated as separate documents; ``component_id`` is null only if every id in the
    group is null. Empty input gives empty output, and other columns are ignored.
    """
    blocks = BlockStore(select_id_and_text(documents))
    groups = _assign_groups(blocks, shingle, threshold, stripe_shingles)
    blocks.discard()
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def keep_one_per_group(
    documents: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each ``find_near_duplicate_groups`` group.

    If several rows in a group share that id, exactly one is kept. Rows with no words are never grouped and
    are all kept. Empty input gives empty output. Column names are matched case-insensitively, and all
    columns are returned under their original names.
    """
    # Arrow UDFs do not support every column name, so temporarily rename the other columns by position.
    indexed_names = enumerate(map(str.lower, documents.columns))
    safe_names = [
        name if name in ("doc_id", "text") else f"c{n}" for n, name in indexed_names
    ]
    renamed_df = documents.toDF(*safe_names).withColumn(
        "text", F.col("text").cast("string")
    )
    blocks = BlockStore(renamed_df)
    duplicates = (
        _assign_groups(blocks, shingle, threshold, STRIPE_SHINGLES)
        .where("row != first_row")
        .select(
            F.shiftright("row", ROW_BITS).alias("block"),
            (F.col("row") % (1 << ROW_BITS)).cast("int").alias("place"),
            F.lit(None).cast("binary").alias("data"),
        )
    )

    def drop_duplicates(block: Block) -> pa.Table:
        keep_indices = np.delete(
            np.arange(block.rows.num_rows), block.notes[0]["place"].to_numpy()
        )
        return pa.table(block.rows.take(keep_indices))

    return blocks.map(drop_duplicates, renamed_df.schema, duplicates).toDF(
        *documents.columns
    )


class SimilarityJoin(NamedTuple):
    """Result of ``similarity_join``.

    Documents with identical sets form an equivalence class, identified by its minimum id. Links connect classes.

    ``pairs`` has ``left_id``, ``right_id`` and their Jaccard ``similarity``, with the smaller id on the left.
    ``members`` has each ``doc_id`` with its ``n_shingles``, ``class_id`` and ``n_links``, the number of
    other documents it is linked to, including its exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def similarity_join(
    documents: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> SimilarityJoin:
    """Return each similar pair of distinct sets once, without expanding exact duplicates into pairs.

    Sets, links and edge cases follow ``find_near_duplicate_groups``; a document with no words is a singleton
    class. Each task compares at most two stripes, but total work grows with the number of links, so prefer
    ``find_near_duplicate_groups`` when large numbers of near-duplicates only need to be grouped.
    """
    exact_threshold = _to_fraction(threshold)
    blocks = BlockStore(select_id_and_text(documents))
    with working_tables() as materialize:
        sets = materialize(_build_shingle_sets(blocks, shingle, exact_threshold))
        blocks.discard()
        candidates = sets.where("may_link")
        classes = materialize(_group_identical_sets(candidates))
        cells = _filter_candidate_cells(
            candidates, classes, exact_threshold, stripe_shingles, materialize
        )

        class_info = classes.select("node", "first.doc_id", "size")
        edges = _find_similarity_edges(
            cells, candidates, exact_threshold, stripe_shingles
        ).join(class_info, "node")
        edges = written(
            edges.join(
                class_info.toDF("partner", "partner_id", "partner_size"), "partner"
            ),
            "pairs",
        ).rows
        neighbour_counts = edges.select("node", "partner_size").union(
            edges.select("partner", "size")
        )
        neighbour_counts = neighbour_counts.groupBy("node").agg(
            F.sum("partner_size").alias("reached")
        )
        n_links = (F.col("size") - 1 + F.coalesce("reached", F.lit(0))).alias("n_links")
        link_counts = classes.join(neighbour_counts, "node", "left").select(
            *DIGEST, "first", n_links
        )
        candidate_docs = candidates.join(link_counts, DIGEST).select(
            "doc_id", "n_shingles", "first.doc_id", "n_links"
        )
        singletons = sets.where("NOT may_link").select(
            "doc_id", "n_shingles", "doc_id", F.lit(0)
        )
        members = written(
            candidate_docs.union(singletons).toDF(
                "doc_id", "n_shingles", "class_id", "n_links"
            ),
            "members",
        ).rows
    sorted_ids = F.sort_array(F.array("doc_id", "partner_id"))
    return SimilarityJoin(
        edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        ),
        members,
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_sets(
    blocks: BlockStore, shingle: int, threshold: Fraction
) -> DataFrame:
    if shingle < 1:
        raise ValueError("shingle must be positive")
    frequencies = blocks.count(
        lambda block: (_hash_shingles(block, shingle)[0], [None])
    )
    return blocks.map(
        partial(_sort_shingle_sets, shingle, threshold), SETS, frequencies
    )


def _assign_groups(
    blocks: BlockStore, shingle: int, threshold: float, stripe_shingles: int
) -> DataFrame:
    """Return each ``row`` with its id and set size, plus its group's minimum id, ``first_row`` and size."""
    exact_threshold = _to_fraction(threshold)
    with working_tables() as materialize:
        sets = materialize(_build_shingle_sets(blocks, shingle, exact_threshold))
        candidates = sets.where("may_link")
        classes = materialize(_group_identical_sets(candidates))
        cells = _filter_candidate_cells(
            candidates, classes, exact_threshold, stripe_shingles, materialize
        )
        full_sets = candidates.select(WHOLE_SETS)
        index_factory = partial(exact_index, threshold=exact_threshold)
        forests = _forests(
            cells, full_sets, index_factory, stripe_shingles, materialize
        )
        components = connected_components(forests.toDF("source", "target"))

        doc_cols = ["row", "doc_id", "n_shingles"]
        candidate_docs = candidates.join(
            _summarize_components(classes, components, materialize), DIGEST
        )
        candidate_docs = candidate_docs.select(
            *doc_cols, "first.doc_id", "first.row", "group_size"
        )
        singletons = sets.where("NOT may_link").select(
            *doc_cols, "doc_id", "row", F.lit(1)
        )
        return written(
            candidate_docs.union(singletons).toDF(
                *doc_cols, "component_id", "first_row", "group_size"
            ),
            "groups",
        ).rows


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Group sets by digest, returning each class's representative ``node``, ``first`` document and ``size``."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    aggregations = (
        F.min("node").alias("node"),
        F.min(sort_key).alias("first"),
        F.count("*").alias("size"),
    )
    return sets.groupBy(DIGEST).agg(*aggregations)


def _summarize_components(
    classes: DataFrame, components: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return each digest with the ``first`` document and ``group_size`` of its connected component."""
    class_components = materialize(
        classes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_stats = class_components.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("group_size")
    )
    return class_components.select(*DIGEST, "component").join(
        as_skew_join_side(component_stats), "component"
    )


def _hash_shingles(block: Block, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = Words(block.rows["text"], fold_case=True).shingles(shingle)
    salted = (
        hashes
        ^ splitmix64(np.arange(len(offsets) - 1, dtype=np.uint64))[
            parent_indices(offsets)
        ]
    )
    order = np.argsort(salted)
    # Sets are unordered, so it does not matter which occurrence of a duplicate shingle is kept.
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[order[1:][np.diff(salted[order]) == 0]] = False
    return hashes[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def _sort_shingle_sets(shingle: int, threshold: Fraction, block: Block) -> pa.Table:
    hashes, offsets = _hash_shingles(block, shingle)
    doc_freq = block.totals(0, hashes)[:, 0]
    sizes = np.diff(offsets)
    doc_idx = parent_indices(offsets)
    n_unshared = segment_sums(doc_freq == 1, offsets)
    prefix_lengths = np.maximum(compute_slack(sizes, threshold) + 1 - n_unshared, 0) * (
        sizes > 0
    )
    may_link = prefix_lengths > 0

    shared_idx = np.flatnonzero(may_link[doc_idx] & (doc_freq > 1))
    shared_idx = shared_idx[
        np.lexsort((hashes[shared_idx], doc_freq[shared_idx], doc_idx[shared_idx]))
    ]
    sorted_hashes = hashes[shared_idx]
    sorted_offsets = lengths_to_offsets((sizes - n_unshared) * may_link)
    prefix_idx = shared_idx[concat_ranges(sorted_offsets[:-1], prefix_lengths)]
    bitmap_words = bitmap_word_counts(sizes) * may_link
    sketch_lengths = choose_sketch_lengths(
        doc_freq[shared_idx], sorted_offsets, prefix_lengths, bitmap_words
    )
    # The upper 32 bits are enough for a sketch, since a hash collision only adds a false-positive candidate.
    sketches = (
        sorted_hashes[concat_ranges(sorted_offsets[:-1], sketch_lengths)]
        >> np.uint64(32)
    ).astype(np.uint32)
    bitmaps = build_parity_bitmaps(sorted_hashes, sorted_offsets, bitmap_words)
    row_keys = block.row_keys()
    return pa.table(
        {
            "row": row_keys,
            "node": splitmix64(row_keys.view(np.uint64)).view(np.int64),
            "doc_id": block.rows["doc_id"].cast(pa.int64()),
            "n_shingles": sizes,
            "may_link": may_link,
            "digest": segment_sums(hashes, offsets, np.uint64).view(np.int64),
            "second_digest": segment_sums(splitmix64(hashes), offsets, np.uint64).view(
                np.int64
            ),
            "n_shared": sizes - n_unshared,
            "prefix": to_list_array(
                hashes[prefix_idx].view(np.int64), lengths_to_offsets(prefix_lengths)
            ),
            "holders": to_list_array(
                doc_freq[prefix_idx], lengths_to_offsets(prefix_lengths)
            ),
            "sketch": to_binary_array(
                sketches, lengths_to_offsets(sketch_lengths)
            ).cast(pa.binary()),
            "bitmap": to_binary_array(bitmaps, lengths_to_offsets(bitmap_words)).cast(
                pa.binary()
            ),
            "shingles": to_binary_array(sorted_hashes, sorted_offsets).cast(
                pa.binary()
            ),
        }
    )


def _filter_candidate_cells(
    sets: DataFrame,
    classes: DataFrame,
    threshold: Fraction,
    stripe_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return cells of the nodes that pass the sketch filter. Any two similar nodes share a cell."""
    cells = _with_cell_weights(
        _assign_cells(sets.join(classes.select("node", "size"), "node"), threshold),
        sets,
        materialize,
    )
    index_factory = partial(SketchIndex, threshold=threshold)
    sketch_forests = _forests(
        cells,
        sets.select(SKETCHES),
        index_factory,
        SKETCHES_PER_SET * stripe_shingles,
        materialize,
    )
    return _with_cell_weights(
        sketch_forests.withColumnRenamed("root", "cell"), sets, materialize
    )


def _assign_cells(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign nodes to cells by prefix filtering, returning ``cell`` and ``node``.

    Two similar sets share a blocking key: their first common shingle and the smaller set's size class.
    Earlier shingles cannot contribute to the overlap, so that shingle's position gives an upper bound on the
    partner's size, stored as ``reach``. Only a *host*, an entry whose ``reach`` is at least its own set size,
    can be the smaller set of a pair. Shingles that occur only in a node's exact duplicates are skipped,
    since they cannot match another node.
    """
    size = F.col("n_shingles")
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_partner_size = F.expr(
        f"(n_shared - pos) * {numerator + denominator} div {numerator} - n_shingles"
    )
    min_partner_size = F.expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )

    def to_size_class(count: Column) -> Column:
        return F.floor(2 * F.log2(count))

    shared_prefix = F.expr(
        "zip_with(prefix, holders, (shingle, holders) -> if(holders > size, shingle, NULL))"
    )
    prefix_shingles = nodes.select(
        "node",
        "n_shingles",
        "n_shared",
        F.posexplode(shared_prefix).alias("pos", "shingle"),
    ).dropna()
    size_classes = F.sequence(
        to_size_class(min_partner_size), to_size_class(F.least(max_partner_size, size))
    )
    entries = prefix_shingles.where(max_partner_size >= min_partner_size).select(
        "node",
        "n_shingles",
        "shingle",
        max_partner_size.alias("reach"),
        F.explode(size_classes).alias("size_class"),
    )
    is_host = (F.col("reach") >= size) & (F.col("size_class") == to_size_class(size))
    leaders = entries.groupBy("shingle", "size_class").agg(
        F.min(F.when(is_host, F.col("node"))).alias("cell"),
        F.min(F.when(is_host, size)).alias("least_host"),
        F.count("*").alias("entries"),
    )
    leaders = as_skew_join_side(leaders.where("entries > 1 AND cell IS NOT NULL"))
    return (
        entries.join(leaders, ["shingle", "size_class"])
        .where("reach >= least_host")
        .select("cell", "node")
    )


def _with_cell_weights(
    members: DataFrame, sets: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Add each node's ``weight`` and its cell's total ``load``, dropping single-node cells."""
    weights = sets.select("node", (F.col("n_shingles") + SET_OVERHEAD).alias("weight"))
    members = materialize(members.distinct().join(weights, "node"))
    loads = members.groupBy("cell").agg(
        F.sum("weight").alias("load"), F.count("*").alias("nodes")
    )
    return materialize(
        members.join(as_skew_join_side(loads.where("nodes > 1")), "cell")
    )


def _forests(
    cells: DataFrame,
    sets: DataFrame,
    index_factory: IndexFactory,
    stripe_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Build spanning forests as ``node`` and ``root`` rows, where nodes linked within a cell share a root.

    Each task searches one tile, keyed by cell, stripe and batch. A cell is split into stripes if it is a large
    share of the total work or too large for one task. The first pass searches each stripe together with the
    cell's leader. Sets that reach the leader are already connected, so the second pass probes with only the
    unmatched sets, in batches that are each compared against every stripe.
    """

    def hash_bucket(count_col: str) -> Column:
        return F.array(F.pmod(F.xxhash64("node"), F.col(count_col)))

    def all_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    def assign_tiles(
        df: DataFrame, stripes: Column, batches: Column, is_probe: bool
    ) -> DataFrame:
        df = df.withColumn("stripe", F.explode(stripes)).withColumn(
            "batch", F.explode(batches)
        )
        return df.select(
            "cell", "stripe", "batch", "node", "root", F.lit(is_probe).alias("probes")
        )

    def search_tiles(members: DataFrame, tiles: DataFrame) -> DataFrame:
        # Most sets are not in any tile, so apply a Bloom filter to avoid shuffling them for the join.
        filtered_sets = BloomFilter.of(
            members.select("node"), num_members
        ).possible_matches(sets)
        tile_sets = (
            tiles.join(filtered_sets, "node")
            .drop("node")
            .withColumnRenamed("root", "node")
        )
        # Sketches are small but expensive to search, so repartition explicitly to stop AQE coalescing by size.
        grouped = tile_sets.repartition(num_tasks, "cell", "stripe", "batch").groupBy(
            "cell", "stripe", "batch"
        )
        components = grouped.applyInArrow(
            lambda tile: find_local_components(index_factory, tile),
            "cell long, node long, root long",
        )
        return materialize(components.distinct())

    num_members, total_weight = cells.agg(
        F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))
    ).first()
    shuffle_partitions = int(
        cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(min(total_weight // LEAST_STRIPE_SHINGLES, shuffle_partitions), 1)
    target_stripe_size = min(
        max(total_weight // num_tasks, LEAST_STRIPE_SHINGLES), stripe_shingles
    )
    cells = cells.withColumn("stripes", F.ceil(F.col("load") / target_stripe_size))
    stripe_ids = F.when(
        F.col("node") == F.col("cell"), all_buckets("stripes")
    ).otherwise(hash_bucket("stripes"))
    initial_roots = cells.withColumn("root", F.col("node"))
    forests = search_tiles(
        cells, assign_tiles(initial_roots, stripe_ids, F.array(F.lit(0)), is_probe=True)
    )

    striped_cells = cells.where("stripes > 1").join(forests, ["cell", "node"])
    unmatched_loads = (
        striped_cells.where("root != cell")
        .groupBy("cell")
        .agg(F.sum("weight").alias("stray_load"))
    )
    if unmatched_loads.isEmpty():
        return forests.select("node", "root")
    tile_size = F.least(
        F.greatest(F.col("stray_load") / STRAY_BATCHES, F.lit(target_stripe_size)),
        F.lit(stripe_shingles),
    )
    tile_counts = {
        "stripes": F.ceil(F.col("load") / tile_size),
        "batches": F.ceil(F.col("stray_load") / tile_size),
    }
    tiled_cells = materialize(
        striped_cells.join(as_skew_join_side(unmatched_loads), "cell").withColumns(
            tile_counts
        )
    )
    probe_side = assign_tiles(
        tiled_cells.where("root != cell"),
        all_buckets("stripes"),
        hash_bucket("batches"),
        is_probe=True,
    )
    build_side = assign_tiles(
        tiled_cells, hash_bucket("stripes"), all_buckets("batches"), is_probe=False
    )
    merged_roots = (
        search_tiles(tiled_cells, probe_side.union(build_side))
        .where("node != root")
        .toDF("cell", "root", "new_root")
    )
    return forests.select("node", "root").union(
        forests.join(merged_roots, ["cell", "root"]).select("node", "new_root")
    )


def _find_similarity_edges(
    cells: DataFrame, sets: DataFrame, threshold: Fraction, stripe_shingles: int
) -> DataFrame:
    """Return ``node``, ``partner`` and ``similarity``, with node < partner. Each task searches two stripes of a cell."""
    num_stripes = F.ceil(F.col("load") / stripe_shingles)
    stripe_pairs = cells.withColumn("stripe", F.pmod(F.xxhash64("node"), num_stripes))
    stripe_pairs = stripe_pairs.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), num_stripes - 1))
    )
    tile_key = F.least("stripe", "other").alias("low"), F.greatest(
        "stripe", "other"
    ).alias("high")
    tiles = stripe_pairs.select("cell", *tile_key, "stripe", "node").join(
        sets.select(WHOLE_SETS), "node"
    )
    matches = tiles.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: find_similar_pairs(threshold, tile), LINKS
    )
    return matches.select("node", F.inline("links")).distinct()
