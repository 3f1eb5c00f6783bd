"""Text helpers for codes, names and addresses."""

import re
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)


def split_on_delimiters(text: Column | str, delimiters: Sequence[str]) -> Column:
    """Split on literal delimiters, matching from left to right and keeping empty strings."""
    return F.split(text, "|".join(re.escape(delimiter) for delimiter in delimiters))


def strip_white_space(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def percent_encode(text: Column | str) -> Column:
    """Escape every UTF-8 byte that RFC 3986 does not list as unreserved."""
    encoded = F.url_encode(text)
    for form_style, uri_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_style), F.lit(uri_style))
    return encoded


def exceeds_utf16_units(text: Column | str, limit: int) -> Column:
    """Check whether the text overflows a database column of ``limit`` UTF-16 code units. False for null."""
    # A string never has more UTF-16 code units than UTF-8 bytes, so short strings skip the encoding.
    too_long = (F.octet_length(text) > limit) & (
        F.octet_length(F.encode(text, "UTF-16BE")) > 2 * limit
    )
    return F.coalesce(too_long, F.lit(False))


def normalize_text(text: Column | str) -> Column:
    """Normalize to lowercase Unicode NFC for comparison. Uses a UDF because Spark has no built-in NFC."""

    @F.arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        values = [
            value and unicodedata.normalize("NFC", value) for value in texts.to_pylist()
        ]
        return pa.array(values, pa.string())

    return F.lower(normalize_nfc(text))
