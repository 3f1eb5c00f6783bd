"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "node",
        "block",
        "place",
        "key",
        "fields",
        "words",
        "copy",
        "size",
        "shard",
        "KEPT",
    ),
    *(
        "spans",
        "rate",
        "n_words",
        "fingerprint",
        "learned",
        "component_id",
        "ids",
        "domain",
        "a.b",
    ),
)
# Python treats the no-break space and the unit separator as whitespace, but our tokenizer does not.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "  ÉTÉ été à\x1f 😀😀 中文\x00 x\r\n"),
    (9006, "the same row twice over and over"),
    (9006, "the same row twice over and over"),
    (9007, "one id with one text"),
    (9007, "and the same id with another"),
    (None, "a text without an id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)


def create_documents_df(spark, rows, partitions: int = 3) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_stored_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / "documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))
