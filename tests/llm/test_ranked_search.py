import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterledger.llm.postings import (
    Bm25,
    PostingList,
    compute_impacts,
    build_posting_lists,
    read_index,
    extract_terms,
    write_index,
)
from meterledger.llm.queries import benchmark_matches
from meterledger.llm.queries_sql import BENCHMARK_MATCHES
from meterledger.llm.ranked_search import top_k_documents, search
from tests.helpers import assert_matches_sql, to_multiset
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_bm25(rows, queries, k: int, k1_tenths: int, b_percent: int) -> Counter:
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_query = defaultdict(set)
    norms = [
        k1_tenths
        * (100 - b_percent + b_percent * counts.total() * n_docs // total_length)
        for _, counts in doc_term_counts
    ]
    for item_id, text in queries:
        terms_by_query[item_id] |= set(terms(text))

    def score(query_terms: set[str], counts: Counter, norm: int) -> int:
        return sum(
            math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + norm))
            for term in query_terms
            if term in counts
        )

    results = Counter()
    for item_id, query_terms in terms_by_query.items():
        scored = [
            (doc_id, score(query_terms, counts, norm))
            for (doc_id, counts), norm in zip(doc_term_counts, norms)
        ]
        ranked = sorted(
            (row for row in scored if row[1]),
            key=lambda row: (-row[1], row[0] is None, row[0] or 0),
        )
        results.update((item_id, rank, *row) for rank, row in enumerate(ranked[:k], 1))
    return results


def create_queries_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def shard():
    texts = [generate_text(n, 20 + n % 90, 3_000) for n in range(6_000)]
    all_terms, lengths = extract_terms(pa.array(texts))
    norms = Bm25().norms(lengths, len(texts), int(lengths.sum()))
    posting_rows = pa.table(build_posting_lists(all_terms, lengths, norms)).to_pylist()
    return texts, norms, {row.pop("term"): row for row in posting_rows}


def test_blocks_decompress_independently_and_store_max_impact(shard):
    texts, norms, postings_by_term = shard
    for term in ("w1", "w7", "w2500"):
        frequencies = np.array([text.split().count(term) for text in texts])
        doc_indices, postings = np.flatnonzero(frequencies), PostingList(
            **postings_by_term[term.encode()], norms=norms
        )
        blocks = [
            postings.decompress(np.array([block])) for block in range(postings.n_blocks)
        ]
        assert np.hstack(blocks).tolist() == [
            doc_indices.tolist(),
            compute_impacts(frequencies, norms)[doc_indices].tolist(),
        ]
        assert [impacts.max() for _, impacts in blocks] == postings.maxima[:-1].tolist()


def test_top_k_is_exact_and_skips_most_blocks(shard):
    texts, norms, postings_by_term = shard
    n_blocks = n_decompressed = 0
    for seed in range(40):
        posting_rows = [
            postings_by_term[term]
            for term in set(generate_text(-seed, 8, 3_000).encode().split())
        ]
        weighted_postings = [
            (
                int(1000 * math.log(6_001 / row["n_docs"])),
                PostingList(**row, norms=norms),
            )
            for row in posting_rows
        ]
        top_docs, scores = top_k_documents(
            weighted_postings, np.arange(len(texts)), k=5
        )
        n_blocks += sum(postings.n_blocks for _, postings in weighted_postings)
        n_decompressed += sum(
            postings.n_decompressed for _, postings in weighted_postings
        )

        expected_scores = np.zeros(len(texts), np.int64)
        for weight, postings in weighted_postings:
            doc_indices, impacts = postings.decompress(np.arange(postings.n_blocks))
            expected_scores[doc_indices] += weight * impacts
        assert (
            top_docs.tolist()
            == np.argsort(-expected_scores, kind="stable")[:5].tolist()
            and (scores == expected_scores[top_docs]).all()
        )
    assert n_decompressed < n_blocks / 2


@pytest.mark.parametrize(
    ("k", "shard_bytes", "scoring"),
    [(3, 4_000, Bm25(20, 50)), (60, 16 << 20, Bm25(0, 100))],
)
def test_rankings_match_brute_force_bm25(
    spark, awkward_rows, tmp_path, k, shard_bytes, scoring
):
    duplicates = [(n, "w3 w40 Copy_of-a TEXT.") for n in [*range(500, 100, -1), None]]
    rows = [
        *awkward_rows,
        *duplicates,
        *((n, generate_text(n, n % 40, 200)) for n in range(1_000, 1_400)),
    ]
    queries = [(n, generate_text(-n, 1 + n, 300)) for n in range(25)] + [
        (30, generate_text(30, 3_000)),
        (31, "copy"),
        (32, "w1"),
    ]
    queries += [
        (40, None),
        (41, ""),
        (42, "?!"),
        (43, "unknown"),
        (44, "Été"),
        (45, "ÉtÉ 😀😀"),
        (None, "ID"),
    ]
    queries += [(50, "same same"), (50, "same same"), (50, "least greatest")]
    write_index(
        with_conflicting_columns(create_documents_df(spark, rows)),
        str(tmp_path / "index"),
        scoring,
        shard_bytes,
    )
    queries_df = create_queries_df(spark, queries).withColumns(
        {name: F.lit("mine") for name in ("term", "doc_id", "rank")}
    )
    result = search(read_index(spark, str(tmp_path / "index")), queries_df, k)
    assert to_multiset(result) == brute_force_bm25(
        rows, queries, k, scoring.k1_tenths, scoring.b_percent
    )


def test_search_ignores_zero_weight_terms_and_accepts_string_ids(spark, tmp_path):
    index = write_index(
        create_documents_df(spark, [(n, f"all n{n}") for n in range(600)]),
        str(tmp_path / "index"),
    )
    queries_df = create_queries_df(spark, [(1, "all"), (2, "all n7")]).withColumn(
        "item_id", F.col("item_id").cast("string")
    )
    assert to_multiset(search(index, queries_df).drop("score")) == to_multiset(
        [("2", 1, 7)]
    )
    assert search(index, queries_df.limit(0)).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_empty_index_returns_no_results(spark, tmp_path, rows):
    index = write_index(create_documents_df(spark, rows), str(tmp_path / "index"))
    assert search(index, create_queries_df(spark, [(1, "any")])).collect() == []


def test_query_matches_reference_sql(spark, snapshot_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{snapshot_dir}/{table}.parquet'"
        )
    assert_matches_sql(
        benchmark_matches(spark, snapshot_dir), connection, BENCHMARK_MATCHES
    )
