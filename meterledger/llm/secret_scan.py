"""Detect and mask credentials in text.

Spark regexes find candidate spans. Three kinds have no structure to validate and are reported heuristically:
a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal string. All other kinds are
reported only after ``key_formats`` has decoded and parsed them. Only these candidates are sent to Python,
never the full texts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterledger.llm.columns import let, regex_match_spans, unique_column_name
from meterledger.llm.key_formats import CANDIDATE_PATTERNS, confirm
from meterledger.llm.personal_data import mask_spans

# Maps each kind to its regex and the minimum length of the value, which is the regex's capture group.
HEURISTIC_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,}+)", 20),
    "hex": (r"([0-9a-f]{24,}+)", 24),
}
# One list of confirmed secrets per candidate in a text.
CONFIRMATIONS_TYPE = pa.list_(
    pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add a ``secrets`` column listing the secrets in each row's full text. Requires no shuffle.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` (0-based code point offsets), a ``value_start``
    that skips the name it is assigned to, and a ``confirmed`` flag for whether its structure was validated. Secrets
    are sorted by start; on ties, the kinds in ``HEURISTIC_PATTERNS`` come first, in the order listed. Spans of one
    kind are leftmost, non-overlapping matches, but a confirmed key may also be reported as a heuristic match.

    A null or empty text has no secrets. Duplicate rows and null ids pass through, and empty input gives empty output.
    Other columns are preserved; an existing ``secrets`` column is replaced.
    """
    return _with_secrets(documents, "secrets")


def mask_secrets(documents: DataFrame, confirmed_only: bool = False) -> DataFrame:
    """Replace the value of each secret in ``text`` with a placeholder such as ``[RSA_PRIVATE_KEY]``.

    Overlapping secrets are merged. ``confirmed_only`` skips heuristic matches, such as commit hashes. All rows
    and columns are preserved: null stays null, duplicate rows are each masked, and empty input gives empty output.
    """
    secrets_col = unique_column_name(documents, "secrets")
    to_mask = F.filter(
        secrets_col, lambda secret: secret["confirmed"] | (not confirmed_only)
    )
    value_spans = F.transform(
        to_mask, lambda secret: secret.withField("start", secret["value_start"])
    )
    masked_text = let(
        value_spans, lambda spans: mask_spans(F.col("text").cast("string"), spans)
    )
    return (
        _with_secrets(documents, secrets_col)
        .withColumn("text", masked_text)
        .drop(secrets_col)
    )


def _with_secrets(documents: DataFrame, output_col: str) -> DataFrame:
    text = F.col("text").cast("string")
    with_candidates = documents.withColumn(
        output_col,
        F.concat(*(regex_match_spans(text, pattern) for pattern in CANDIDATE_PATTERNS)),
    )
    confirmations = F.arrow_udf(
        _confirm_candidates, from_arrow_type(CONFIRMATIONS_TYPE)
    )(F.col(output_col)["match"])

    def to_absolute_spans(candidate: Column, secrets: Column) -> Column:
        def to_span(secret: Column) -> Column:
            start, end = (
                candidate["start"] + secret[field] for field in ("start", "end")
            )
            return _sortable_span(
                len(HEURISTIC_PATTERNS), secret["kind"], start, end, start
            )

        return F.transform(secrets, to_span)

    confirmed = F.flatten(F.zip_with(output_col, confirmations, to_absolute_spans))
    spans = F.concat(
        *(_find_heuristic_spans(text, kind) for kind in HEURISTIC_PATTERNS), confirmed
    )
    return with_candidates.withColumn(
        output_col, F.array_sort(F.filter(spans, F.isnotnull))["secret"]
    )


def _find_heuristic_spans(text: Column, kind: str) -> Column:
    pattern, min_length = HEURISTIC_PATTERNS[kind]

    def to_span_or_null(match: Column) -> Column:
        length = F.length(F.regexp_extract(match["match"], pattern, 1))
        span = _sortable_span(
            list(HEURISTIC_PATTERNS).index(kind),
            F.lit(kind),
            match["start"],
            match["end"],
            match["end"] - length,
        )
        return F.when(length >= min_length, span)

    return F.transform(regex_match_spans(text, pattern), to_span_or_null)


def _sortable_span(
    precedence: int, kind: Column, start: Column, end: Column, value_start: Column
) -> Column:
    """Build a struct of the sort keys (``start``, ``precedence``) followed by the ``secret``."""
    fields = {"kind": kind, "start": start, "end": end, "value_start": value_start}
    fields["confirmed"] = F.lit(precedence == len(HEURISTIC_PATTERNS))
    secret = F.struct(*(value.alias(field) for field, value in fields.items()))
    return F.struct(
        start.alias("start"),
        F.lit(precedence).alias("precedence"),
        secret.alias("secret"),
    )


def _confirm_candidates(candidates: pa.Array) -> pa.Array:
    return pa.array(
        [[*map(confirm, row_candidates)] for row_candidates in candidates.to_pylist()],
        CONFIRMATIONS_TYPE,
    )
