"""Strict parsing of complete JSON documents stored in a string column.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value and
treats a single object as an array. These functions return null in all of those cases, so that an
error response or a corrupt download is never mistaken for data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Session config that lets VARIANT parse objects with duplicate keys.
LAST_KEY_COUNTS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# VARIANT types of the non-numeric, non-null JSON scalars.
VARIANT_TEXTS = ("STRING", "BOOLEAN")

_IN_STRING = r'(?:[^"\\]++|\\.)*+'
# Matches a key, a string value or a number. The groups capture the parts that ``skeleton`` keeps.
_TOKEN = rf'("{_IN_STRING}")(?=\s*+:)|("){_IN_STRING}(")|-?([0-9])[0-9.eE+-]*+'
# The first non-object element either starts the array or follows an object, and is not a key.
_OTHER_FIRST_ELEMENT = r"^\s*+\[\s*+[^{\]]"
_OTHER_ELEMENT_AFTER_OBJECT = rf'\}}\s*+,\s*+(?!\{{|"{_IN_STRING}"\s*+:)'


def json_document(text: Column | str, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one JSON value of that shape.

    The type must contain a string. A sentinel value is appended to force the parser to consume the
    entire input. The sentinel holds the hash of the input, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    prefix, suffix, path = _build_string_template(data_type)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), sentinel, F.lit(f"{suffix}]")
    )

    def unwrap_if_valid(pair: Column) -> Column:
        parsed_sentinel = F.get(pair, 1)
        for key in path:
            parsed_sentinel = (
                F.get(parsed_sentinel, key)
                if isinstance(key, int)
                else parsed_sentinel[key]
            )
        return F.when(
            (F.array_size(pair) == 2) & (parsed_sentinel == sentinel), pair[0]
        )

    # Bind the parsed pair to a lambda variable so it is not reparsed for every reference.
    return F.transform(
        F.array(F.from_json(wrapped_json, ArrayType(data_type), STRICT_JSON)),
        unwrap_if_valid,
    )[0]


def parse_json_objects(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON array into structs, returning null if ``text`` is not a well-formed array.

    Missing or mistyped fields become null, and the last value wins for duplicate keys. Non-object
    elements become null and keep their position.

    The text is parsed once: directly into structs, or as a VARIANT if it may contain non-objects. Only
    input that VARIANT rejects is reparsed, which includes duplicate keys unless ``LAST_KEY_COUNTS`` is set.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed_mixed = F.coalesce(
        _parse_objects_via_variant(text, schema),
        _parse_objects_individually(text, schema),
    )
    may_be_mixed = (
        ~text.startswith("[{") & text.rlike(_OTHER_FIRST_ELEMENT)
    ) | text.rlike(_OTHER_ELEMENT_AFTER_OBJECT)
    return F.when(may_be_mixed, parsed_mixed).otherwise(
        json_document(text, ArrayType(schema))
    )


def _parse_objects_via_variant(text: Column, schema: StructType) -> Column:
    """Parse the array as a VARIANT, using the same sentinel check as ``json_document``.

    Non-string fields stay VARIANT until type-checked, since a cast would coerce "1.5" and true to numbers.
    """
    sentinel = F.xxhash64(text).cast("string")
    string_fields = {field.name for field in schema if field.dataType == StringType()}
    raw_schema = StructType(
        [
            StructField(name, StringType() if name in string_fields else VariantType())
            for name in schema.names
        ]
    )

    def cast_field(element: Column, field: StructField) -> Column:
        value = element[field.name]
        if field.name in string_fields:
            return value
        return F.when(
            ~F.schema_of_variant(value).isin(*VARIANT_TEXTS),
            value.try_cast(field.dataType),
        )

    def cast_element(element: Column) -> Column:
        return F.when(
            element.isNotNull(),
            F.struct(
                *(cast_field(element, field).alias(field.name) for field in schema)
            ),
        )

    def unwrap_if_valid(pair: Column) -> Column:
        elements = F.try_variant_get(pair, "$[0]", "variant").try_cast(
            ArrayType(raw_schema)
        )
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.transform(elements, cast_element),
        )

    parsed_pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.transform(F.array(parsed_pair), unwrap_if_valid)[0]


def _parse_objects_individually(text: Column, schema: StructType) -> Column:
    string_array_type = ArrayType(StringType())

    def parse_if_object(element_json: Column, element_skeleton: Column) -> Column:
        return F.when(
            element_skeleton.startswith("{"),
            F.from_json(element_json, schema, STRICT_JSON),
        )

    return F.zip_with(
        json_document(text, string_array_type),
        json_document(skeleton(text), string_array_type),
        parse_if_object,
    )


def json_array_size(text: Column | str) -> Column:
    """Return the number of elements, or null exactly when ``parse_json_objects`` returns null."""
    return F.array_size(parse_json_objects(text, StructType().add("", StringType())))


def skeleton(text: Column | str) -> Column:
    """Reduce well-formed JSON to its keys and structure, with empty string values and one-digit numbers."""
    return F.regexp_replace(text, _TOKEN, "$1$2$3$4")


def _build_string_template(data_type: DataType) -> tuple[str, str, list[int | str]]:
    """Return the JSON prefix, suffix and path for embedding a string in a minimal value of ``data_type``."""
    if isinstance(data_type, ArrayType):
        prefix, suffix, path = _build_string_template(data_type.elementType)
        return f"[{prefix}", f"{suffix}]", [0, *path]
    if isinstance(data_type, StructType):
        name = next(field.name for field in data_type if field.dataType == StringType())
        return f'{{"{name}":"', '"}', [name]
    return '"', '"', []
