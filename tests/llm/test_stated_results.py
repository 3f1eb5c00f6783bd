from collections import Counter

import duckdb
import pytest

from meterledger.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    generate_text,
    records,
)

QUERY_SQL_PAIRS = [
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    (queries.similar_document_groups, queries_sql.SIMILAR_DOCUMENT_GROUPS),
]


@pytest.fixture(scope="module", params=["stored", "odd"])
def documents(request, spark, snapshot_dir, tmp_path_factory) -> tuple[str, str]:
    """Return the directory containing the documents table and the path or glob of its Parquet files."""
    if request.param == "stored":
        return snapshot_dir, f"{snapshot_dir}/documents.parquet"
    data_dir = tmp_path_factory.mktemp("odd")
    text = generate_text(1, 300)
    rows = {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None}
    rows |= {
        1: text,
        2: apply_random_edits(text, 1, 2),
        3: text.upper(),
        4: "ho " * 36,
        5: "ho " * 34,
        6: "ONE",
    }
    create_documents_df(spark, list(rows.items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir), f"{data_dir}/documents.parquet/*.parquet"


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, documents, query, sql):
    data_dir, parquet_path = documents
    with duckdb.connect() as connection:
        connection.read_parquet(parquet_path).create_view("documents")
        reference = connection.sql(sql)
        columns = reference.columns
        expected = Counter(reference.fetchall())
    result = query(spark, data_dir)
    assert result.columns == columns
    assert Counter(tuple(row.values()) for row in records(result)) == expected
