"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized to shared storage and read back, so the next stage sees exactly
those rows and losing an executor only recomputes part of one stage. Stages read ``doc_id`` and
``text``, and all but the last pass other columns through, regardless of their names. Texts are never
truncated, null ids pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterledger.llm.jaccard import keep_one_per_group
from meterledger.llm.mixing import fit_mixture
from meterledger.llm.online_packing import pack_online
from meterledger.llm.personal_data import mask_personal_data
from meterledger.llm.quality import filter_by_quality
from meterledger.llm.queries import (
    SEQUENCE_LENGTH,
    fit_domain_classifier,
    read_documents,
    load_word_vocabulary,
)
from meterledger.session import start_session
from meterledger.sources.scratch import ScratchTable

# Keep weights nonzero: every clean document partly belongs to the other domains, so a zero would drop it.
TRAINING_WEIGHTS = {"clean": 0.98, "low_quality": 0.01, "toxic": 0.01}
# The operators process 2 MB of text at a time, so Spark's much larger Arrow batches would only waste memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-heavy documents, including null and empty texts.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    _use_small_batches(spark)
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep one row per cluster.

    The lowest id is kept, and duplicate rows are also reduced to one. Null and empty texts never
    match and are always kept.
    """
    _use_small_batches(spark)
    return keep_one_per_group(docs, shingle=5, threshold=0.8)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and update ``n_chars`` to match. All rows are kept and null texts stay null."""
    return mask_personal_data(docs, length_column="n_chars")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep clean documents once and downsample the others to their weights, without upsampling.

    Null and empty texts count as zero tokens. Rows with the same id and text are kept or dropped together.
    """
    classifier = fit_domain_classifier(spark, docs, sf_dir)
    return fit_mixture(docs, classifier, TRAINING_WEIGHTS, max_rate=1).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed separately.
    """
    _use_small_batches(spark)
    return pack_online(docs, load_word_vocabulary(), SEQUENCE_LENGTH)


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size. Spark reads it at write time, so it stays set until ``run`` restores it."""
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    previous_table = None
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            table = ScratchTable(stage(spark, docs, sf_dir), name)
            if previous_table:
                previous_table.discard()
            docs, previous_table = table.rows, table
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask, mix and pack a corpus."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(start_session(), options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
