"""Exact BM25 top-k retrieval for batches of queries, using Block-Max MaxScore.

MaxScore (Turtle and Flood, 1995) sorts a query's posting lists by maximum score. Once the combined upper
bound of the lower-scoring lists is below the k-th best score, those lists are non-essential: a document that
appears only in them cannot enter the top k. The essential lists supply the candidates. Per-block maxima
(Chakrabarti, Chaudhuri and Ganti, 2011) then prune most candidates, and a block of a non-essential list is
decompressed only if a remaining candidate falls in it.

Each shard computes a local top k, and Spark merges the results.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterledger.llm.arrays import lengths_to_offsets, to_list_array
from meterledger.llm.postings import PostingList, extract_terms
from meterledger.llm.visits import Cogroup, cogroup_in_arrow
from meterledger.operators.joins import distinct_keys
from meterledger.sources.scratch import materialize

QUERY_BATCH_SIZE = 1_000
# Each task caches score thresholds for up to this many queries and reuses them on its later shards.
MAX_CACHED_THRESHOLDS = 100_000

WeightedPostingLists = Sequence[tuple[int, PostingList]]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents (``rank``, ``doc_id``, ``score``) for each query ``item_id`` and its ``text``.

    ``index`` comes from ``postings.write_index``. A score is the sum of weight times impact over the query's
    distinct terms, where a term in ``df`` of ``N`` documents has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    Only positive scores are returned. Ties are broken by ascending id, nulls last; duplicate documents are
    ranked separately.

    Query texts are never truncated. A query that is null, empty or has no indexed term returns no rows. Rows with
    the same ``item_id`` (a nullable integer or string) form one query with the union of their terms. The result
    is empty if there are no queries or no documents. Other columns are ignored.

    Only the posting lists of query terms are shuffled, and a query is routed only to shards that contain one of
    its terms. No task holds more than one shard in memory, however frequent a term or a text is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shards = index.where("term IS NULL")
    total_docs = shards.agg(F.sum("n_docs")).first()[0] or 0
    terms = F.arrow_udf(_tokenize_queries, "array<binary>")(
        F.col("text").cast("string")
    )
    query_terms = materialize(
        queries.select("item_id", F.explode(terms)).toDF("item_id", "term").distinct(),
        "terms",
    )
    posting_lists = materialize(
        index.join(distinct_keys(query_terms, ["term"]), "term", "semi"), "lists"
    )

    idf_ratio = (2.0 * total_docs + 2) / (2.0 * F.sum("n_docs") + 1)
    weights = (
        posting_lists.groupBy("term")
        .agg(F.floor(1_000 * F.ln(idf_ratio)).alias("weight"))
        .where("weight > 0")
    )
    routed = posting_lists.select("shard", "term").join(
        query_terms.join(weights, "term"), "term"
    )
    shard_queries = routed.groupBy("shard", "item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms")
    )

    schema = (
        StructType([query_terms.schema["item_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )
    hits = cogroup_in_arrow(
        shards.unionByName(posting_lists),
        shard_queries,
        "shard",
        partial(_search_shards, k),
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def top_k_documents(
    posting_lists: WeightedPostingLists,
    tiebreak_ranks: np.ndarray,
    k: int,
    threshold: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's top ``k`` documents that score at least ``threshold``, and their scores.

    Ties are broken by ascending ``tiebreak_ranks``, so a document whose upper bound equals the threshold is not pruned.
    """
    remaining = sorted(posting_lists, key=lambda entry: entry[0] * entry[1].maximum)
    upper_bound = sum(weight * postings.maximum for weight, postings in remaining)
    scores = np.zeros(len(tiebreak_ranks), np.int64)
    while upper_bound >= threshold:
        weight, essential = remaining.pop()
        documents, impacts = essential.decompress(np.arange(essential.n_blocks))
        scores[documents] += weight * impacts
        upper_bound -= weight * essential.maximum
        threshold = _update_threshold(threshold, scores, k)

    candidates = np.flatnonzero(scores >= threshold - upper_bound)
    qualifying = _score_non_essential(scores, candidates, remaining, k, threshold)
    top_docs = qualifying[
        np.lexsort((tiebreak_ranks[qualifying], -scores[qualifying]))[:k]
    ]
    return top_docs, scores[top_docs]


def _score_non_essential(
    scores: np.ndarray,
    candidates: np.ndarray,
    non_essential: WeightedPostingLists,
    k: int,
    threshold: int,
) -> np.ndarray:
    """Add the non-essential lists to ``scores`` in place and return the candidates that can still enter the top k.

    A candidate's upper bound starts from its block maxima. Lists are processed from highest to lowest maximum
    score, replacing each block maximum with the actual impact. A candidate is pruned as soon as its upper bound
    drops below the threshold.
    """
    upper_bounds = scores[candidates]
    for weight, postings in non_essential:
        upper_bounds += weight * postings.maxima[postings.blocks_of(candidates)]
    for weight, postings in reversed(non_essential):
        candidates = candidates[upper_bounds >= threshold]
        upper_bounds = upper_bounds[upper_bounds >= threshold]
        if not len(candidates):
            break
        blocks = postings.blocks_of(candidates)
        upper_bounds -= scores[candidates] + weight * postings.maxima[blocks]
        documents, impacts = postings.decompress(np.unique(blocks))
        scores[documents] += weight * impacts
        upper_bounds += scores[candidates]
        threshold = _update_threshold(threshold, scores[candidates], k)
    return candidates[upper_bounds >= threshold]


def _update_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Raise the threshold to the k-th best score so far. Scores only increase, so it is a lower bound for the top k."""
    above = scores[scores > threshold]
    return int(np.partition(above, -k)[-k]) if len(above) >= k else threshold


def _search_shards(k: int, cogroups: Iterator[Cogroup]) -> Iterator[pa.RecordBatch]:
    thresholds = {}
    for shard, batches in cogroups:
        yield from _search_shard(shard, batches, k, thresholds)


def _search_shard(
    shard: pa.Table, batches: Iterator[pa.RecordBatch], k: int, thresholds: dict
) -> Iterator[pa.RecordBatch]:
    row_by_term = {term: row for row, term in enumerate(shard["term"].to_pylist())}
    doc_ids, norms = (
        shard[name][row_by_term[None]].values for name in ("doc_ids", "norms")
    )
    tiebreak_ranks = pc.rank(doc_ids, tiebreaker="first").to_numpy()

    @cache
    def get_posting_list(term: bytes) -> PostingList:
        fields = (
            shard[name][row_by_term[term]].as_py()
            for name in ("n_docs", "blocks", "postings")
        )
        return PostingList(*fields, norms.to_numpy())

    def run_query(query: dict) -> tuple[np.ndarray, np.ndarray]:
        item_id = query["item_id"]
        posting_lists = [
            (entry["weight"], get_posting_list(entry["term"]))
            for entry in query["terms"]
        ]
        top_docs, scores = top_k_documents(
            posting_lists, tiebreak_ranks, k, thresholds.get(item_id, 1)
        )
        if len(top_docs) == k and (
            item_id in thresholds or len(thresholds) < MAX_CACHED_THRESHOLDS
        ):
            thresholds[item_id] = int(scores[-1])
        return top_docs, scores

    for batch in batches:
        for start in range(0, batch.num_rows, QUERY_BATCH_SIZE):
            queries = batch.slice(start, QUERY_BATCH_SIZE)
            top_docs, scores = zip(*map(run_query, queries.to_pylist()))
            item_ids = queries["item_id"].take(
                np.repeat(np.arange(len(top_docs)), [*map(len, top_docs)])
            )
            hits = {
                "doc_id": doc_ids.take(np.concatenate(top_docs)),
                "score": np.concatenate(scores),
            }
            yield pa.record_batch({"item_id": item_ids} | hits)


def _tokenize_queries(texts: pa.Array) -> pa.Array:
    terms, lengths = extract_terms(texts)
    return to_list_array(terms.cast(pa.binary()), lengths_to_offsets(lengths))
