"""Queries that run the corpus operators with production settings on a folder's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.llm.domains import DomainClassifier, fit_classifier
from meterledger.llm.jaccard import find_near_duplicate_groups
from meterledger.llm.language_model import score_documents
from meterledger.llm.matrices import pack_matrices, write_matrices
from meterledger.llm.mixing import fit_mixture
from meterledger.llm.online_packing import pack_online
from meterledger.llm.personal_data import RECOGNIZERS, find_personal_data
from meterledger.llm.postings import Bm25, write_index
from meterledger.llm.quality import evaluate_quality
from meterledger.llm.ranked_search import search
from meterledger.llm.repeats import remove_repeated_passages
from meterledger.llm.secret_scan import HEURISTIC_PATTERNS, find_secrets
from meterledger.llm.sharding import assign_shards
from meterledger.llm.tokens import Vocabulary
from meterledger.sources.scratch import create_scratch_folder

SEQUENCE_LENGTH = 4096
# Target share of training tokens for each labelled domain.
DOMAIN_WEIGHTS = {"clean": 0.95, "low_quality": 0.03, "toxic": 0.02}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def load_word_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def fit_domain_classifier(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DomainClassifier:
    """Train a domain classifier on the ``labels`` table. Toxic takes precedence over low quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "low_quality"
    )
    domain = domain.when((F.col("toxic") == 0) & (F.col("quality") == 1), "clean")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", domain.alias("domain")
    )
    return fit_classifier(documents, labels_df, list(DOMAIN_WEIGHTS))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics, pass/fail result and rejection reason."""
    return evaluate_quality(read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "dup_line_chars", "dup_ngram_chars"),
    )


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as matrices of byte-level token ids, from which every text can be decoded."""
    vocabulary = Vocabulary.load(
        "byte_bpe_50k.json", end_id=50256, specials_as_text=True
    )
    sequences = pack_matrices(
        read_documents(spark, folder), vocabulary, SEQUENCE_LENGTH
    )
    return write_matrices(
        sequences, f"{create_scratch_folder(spark, 'matrices')}/sequences"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and return a digest of each remaining text.

    ``removed`` lists the removed passages as ``start:end`` word offsets, zero-based with an exclusive end.
    """
    cleaned_df = remove_repeated_passages(
        read_documents(spark, folder), window=35, keep_spacing=False
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    spans = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest,
        F.array_join(spans, ",").alias("removed"),
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-document sampling rates needed to reach the target domain weights, capped at 4."""
    documents = read_documents(spark, folder)
    mixture = fit_mixture(
        documents,
        fit_domain_classifier(spark, documents, folder),
        DOMAIN_WEIGHTS,
        max_rate=4,
    )
    posteriors = (
        F.col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(DOMAIN_WEIGHTS)
    )
    return mixture.rates().select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    packed_df = pack_online(
        read_documents(spark, folder), load_word_vocabulary(), SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, and checksum its text."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    documents = read_documents(spark, folder).select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    return assign_shards(documents, shards=8).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _span_summary(spans: Column, base_kinds: list[str]) -> list[Column]:
    """Build columns with a count per base kind, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``certain`` kinds."""
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *_span_summary(F.col("spans"), certain_kinds),
        F.col("spans")["score"].alias("scores"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, including parsed keys, with counts and a digest of heuristic matches."""
    n_confirmed = F.size(F.filter("secrets", lambda secret: secret["confirmed"])).cast(
        "long"
    )
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *_span_summary(F.col("secrets"), list(HEURISTIC_PATTERNS)),
        n_confirmed.alias("n_confirmed"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 BM25 matches for each item in the ``benchmark`` table, to check for contamination."""
    path = f"{create_scratch_folder(spark, 'index')}/shards"
    index = write_index(
        read_documents(spark, folder), path, Bm25(k1_tenths=20, b_percent=50)
    )
    return search(index, spark.read.parquet(f"{folder}/benchmark.parquet"), k=50)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, folder), shingle=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document under a trigram language model trained on the corpus with a 20% holdout."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        1
    )
    return score_documents(read_documents(spark, folder), ~held_out, order=3).select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
    )
