"""Detect and mask personal data (PII) using built-in Spark functions.

A regex finds candidate spans, a validator confirms them, and nearby context words adjust the score.
The patterns use possessive quantifiers and lookbehinds, so very long runs of letters or digits are
matched in linear time without overflowing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.columns import let, prefix_sums

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.25

# Country codes grouped by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Only texts that match the ``needs`` prefilter are searched. A match that passes ``confirm`` gets
    the base ``score``. ``supporting`` and ``doubting`` are regex alternations of context words that
    raise and lower it. If ``certain`` is set, the span is reported regardless of its final score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str
    certain: bool = False
    needs: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _passes_luhn(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & F.call_function(
        "luhn_check", _extract_digits(match)
    )


def _passes_mod_97(match: Column) -> Column:
    """Validate an IBAN checksum (ISO 13616).

    With the first four characters moved to the end and A-Z mapped to 10-35, the number mod 97 must be 1.
    """
    rearranged = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return (F.length(rearranged) >= 15) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
)
_REFERENCE_CONTEXT_WORDS = "order|invoice|serial|tracking|isbn|sku"
_CARD_CONTEXT_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
# A known country code fixes the IBAN length, regardless of trailing text. Other IBANs end at their last group.
_IBAN_PATTERN = "|".join(
    [
        *(
            rf"(?:{'|'.join(countries.split())})(?:\x20?[A-Z0-9]){{{n - 2}}}"
            for n, countries in IBAN_COUNTRIES_BY_LENGTH.items()
        ),
        r"[A-Z0-9]{4}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)",
    ]
)
# 16 digits grouped 4-4-4-4, or 15 digits grouped 4-6-5.
_CARD_PATTERN = (
    r"(?:[0-9]{4}[\x20-]?){3}[0-9]{4}|[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        "e-?mail|mail|contact|write|courriel|correo",
        "example|sample|placeholder",
        certain=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.6,
        "ip|address|host|server|client|login",
        "version|release|build|section",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        _passes_luhn,
        0.7,
        _CARD_CONTEXT_WORDS,
        _REFERENCE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
        _REFERENCE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{_IBAN_PATTERN})\b",
        _passes_mod_97,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
        "example|sample",
    ),
    # A card number followed by an expiry date or security code, whose combined digits fail card validation.
    Recognizer(
        "card_details",
        rf"(?<![0-9])(?:{_CARD_PATTERN})(?:[\x20-](?:[01]?[0-9][/-](?:20)?[0-9]{{2}}|[0-9]{{3,4}})(?![0-9])){{1,2}}",
        lambda match: _passes_luhn(
            F.regexp_extract(match, f"^(?:{_CARD_PATTERN})(?![0-9])", 0)
        ),
        0.6,
        _CARD_CONTEXT_WORDS,
        _REFERENCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.5,
        "ssn|social security",
        _REFERENCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+)-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda match: ~match.rlike(r"^\(?[01]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
        _REFERENCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        lambda match: match.rlike("[A-Za-z]") & (F.length(_extract_digits(match)) >= 4),
        0.3,
        "token|secret|password|passwd|api[_ -]?key|bearer",
        "commit|checksum|sha|md5",
    ),
)


def find_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the personal data spans in ``text``, ordered by recognizer and then by start offset.

    Offsets are zero-based code points with an exclusive end. Spans of the same kind are leftmost,
    non-overlapping matches; substrings of a match that fails validation are not retried. Spans of
    different kinds may overlap. Null or empty text yields an empty array.
    """
    empty_spans = F.array().cast(SPANS_SCHEMA)
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(text: Column, prefilter_hits: Column) -> Column:
        span_arrays = [
            F.when(
                prefilter_hits[prefilters.index(recognizer.needs)],
                _find_recognizer_spans(text, recognizer, min_score),
            ).otherwise(empty_spans)
            for recognizer in recognizers
        ]
        return F.concat(empty_spans, *span_arrays)

    return let(
        text,
        lambda text: let(
            F.array(*map(text.rlike, prefilters)),
            lambda hits: run_recognizers(text, hits),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    sortable_spans = F.transform(
        spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
    )

    def build_masked_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap = F.array_join(
                F.slice(chars, max_ends[index] + 1, span["start"] - max_ends[index]), ""
            )
            segment = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= max_ends[index], segment)

        end = F.element_at(max_ends, -1)
        suffix = F.slice(chars, end + 1, F.size(chars) - end)
        return F.array_join(
            F.concat(F.transform(sorted_spans, build_segment), suffix), ""
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_sums(sorted_spans["end"], F.greatest)
        return let(
            max_ends,
            lambda max_ends: let(
                F.split(text, ""),
                lambda chars: build_masked_text(chars, sorted_spans, max_ends),
            ),
        )

    return F.when(
        F.size(spans) > 0, let(F.array_sort(sortable_spans), mask_sorted_spans)
    ).otherwise(text)


def find_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``spans`` column by applying ``find_spans`` to each row's full text. Does not shuffle.

    Null or empty text has no spans. Duplicate rows and null ids pass through, and empty input yields
    empty output. Other columns are preserved; an existing ``spans`` column is overwritten.
    """
    return documents.withColumn(
        "spans", find_spans(F.col("text").cast("string"), min_score)
    )


def mask_personal_data(
    documents: DataFrame, min_score: float = 0.5, length_column: str | None = None
) -> DataFrame:
    """Mask personal data in the ``text`` column, preserving all rows and columns. Null text stays null.

    If ``length_column`` exists, it is set to the masked text's length in code points. Long texts are
    never truncated, duplicate rows are masked independently, and empty input yields empty output.
    """
    text = F.col("text").cast("string")
    masked_df = documents.withColumn(
        "text", let(find_spans(text, min_score), lambda spans: mask_spans(text, spans))
    )
    if length_column not in documents.columns:
        return masked_df
    return masked_df.withColumn(
        length_column, F.length("text").cast(documents.schema[length_column].dataType)
    )


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, min_score: float
) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches
    and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )

        def build_span(match: Column, index: Column, ends: Column) -> Column:
            end = ends[index + 1]
            score = _score_with_context(recognizer, gaps[index], gaps[index + 1])
            fields = F.struct(F.lit(recognizer.kind), end - F.length(match), end, score)
            return F.when(recognizer.confirm(match), fields)

        end_offsets = prefix_sums(strides, lambda total, stride: total + stride)
        spans = let(
            end_offsets,
            lambda ends: F.transform(
                matches, lambda match, i: build_span(match, i, ends)
            ),
        )
        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(
            spans.cast(SPANS_SCHEMA), lambda span: span["score"] >= threshold
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = F.concat_ws(
        "\n",
        F.right(before, F.lit(CONTEXT_BEFORE)),
        F.left(after, F.lit(CONTEXT_AFTER)),
    )

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjustment = SUPPORT * contains_any(recognizer.supporting) - DOUBT * contains_any(
        recognizer.doubting
    )
    return F.round(
        F.least(F.greatest(recognizer.score + adjustment, F.lit(0.0)), F.lit(1.0)), 2
    )
