"""Tests for the corpus pipeline. The email address and toxic text are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterledger.llm.columns import uniform
from meterledger.sources.scratch import materialize
from tests.helpers import to_multiset, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
)


def create_pipeline_input(spark, rows):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return create_documents_df(spark, rows).withColumns(metadata_columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus in which IDs below 200 are clean and 200-259 are toxic, with two thirds of them labeled."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, generate_text(n, 150) + " you nitwit" * (n >= 200)) for n in range(260)]
    rows += [
        (300, rows[0][1]),
        (301, apply_random_edits(rows[1][1], 1, 1)),
        (302, "spam and eggs " * 40),
    ]
    rows += [(303, f"{generate_text(303, 80)} ann@mail.example.org"), *EDGE_CASE_ROWS]
    create_pipeline_input(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = (
        spark.range(260)
        .where("id % 3 > 0")
        .selectExpr("id AS doc_id", "1 AS quality", "int(id >= 200) AS toxic")
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect_and_retains_clean_documents(spark, folder):
    docs, stage_outputs = spark.read.parquet(f"{folder}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        stage_outputs[name] = {row["doc_id"]: row for row in records(docs)}

    assert set(stage_outputs["quality_rules"]) == {*range(260), 300, 301, 303}
    assert set(stage_outputs["near_duplicates"]) == {*range(260), 303}
    masked_rows = [
        row
        for doc_id, row in stage_outputs["personal_data"].items()
        if row != stage_outputs["near_duplicates"][doc_id]
    ]
    assert [
        (row["text"][-8:], row["n_chars"] - len(row["text"])) for row in masked_rows
    ] == [(" [EMAIL]", 0)]
    counts_by_toxicity = Counter(
        200 <= doc_id < 260 for doc_id in stage_outputs["mixing"]
    )
    assert counts_by_toxicity[False] >= 199 and counts_by_toxicity[True] < 8
    assert set(stage_outputs["packing"]) == set(stage_outputs["mixing"])
    assert {
        row["doc_id"] for row in records(corpus_pipeline.run(spark, folder))
    } == set(stage_outputs["packing"])


def test_run_restores_session_config(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    with settings(spark, {corpus_pipeline.ARROW_BATCH_SETTING: "12345678"}):
        corpus_pipeline.run(spark, folder)
        assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "12345678"


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 40_000))]
    docs = with_conflicting_columns(create_pipeline_input(spark, rows))
    result = stage(spark, docs, folder)
    if name == "packing":
        assert to_multiset(result.where("piece = 0").select("doc_id")) == to_multiset(
            [row[:1] for row in rows]
        )
    else:
        # With a single label, every text scores 60% clean; this sampling rate best fits such texts to the target weights.
        sample_rate = 0.6 / 0.98 * (0.98 * 0.6 + 0.02 * 0.2) / (0.6**2 + 2 * 0.2**2)
        sampled_df = create_documents_df(spark, rows).where(
            uniform(F.lit(0), F.xxhash64("doc_id", "text")) >= 1 - sample_rate
        )
        expected = {
            "quality_rules": rows[-1:],
            "near_duplicates": list(set(rows)),
            "mixing": sampled_df,
        }.get(name, rows)
        assert result.dtypes == docs.dtypes and to_multiset(
            result.select("doc_id", "text")
        ) == to_multiset(expected)
    assert records(stage(spark, docs.limit(0), folder)) == []
