"""Schema inference for property list fields that are not in the declared schema.

A VARIANT preserves these fields, but most downstream tools expect typed columns. Types are inferred by
aggregating over all rows, so even a field that occurs in a single property gets a column.
"""

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from meterledger.schemas import EXTRA_FIELDS

MAX_FIELD_NAMES = 1_000

# Matches a field name in a VARIANT schema string.
_FIELD_NAME_PATTERN = r"(?:`(?:[^`]++|``)*+`|\w++): "
_SCHEMA_TOKEN_PATTERN = re.compile(
    rf"{_FIELD_NAME_PATTERN}|OBJECT<>|OBJECT|VARIANT|VOID|(?P<fraction>DECIMAL\(\d+,[1-9]\d*\))"
)
# Replacement column types for VARIANT schema types that cannot be stored directly in a table.
_COLUMN_TYPES = {
    "OBJECT": "STRUCT",
    "OBJECT<>": "STRING",
    "VARIANT": "STRING",
    "VOID": "STRING",
}


def with_inferred_columns(
    properties: DataFrame, most_names: int = MAX_FIELD_NAMES
) -> DataFrame:
    """Replace ``extra_fields`` with one typed column per field, ordered by name.

    Objects become structs and lists become arrays, at any depth, and missing fields are null. Fractional
    numbers become doubles. A field whose values have no common type, or are always null or an empty
    object, becomes a string. Names that collide case-insensitively with a column or an earlier field get
    a numeric suffix: ``Area`` and ``area_2``. The input rows are not shuffled.
    """
    base_cols = properties.drop(EXTRA_FIELDS).columns
    schema = infer_extra_fields_schema(properties, most_names)
    if not schema:
        return properties.drop(EXTRA_FIELDS)
    typed_fields = (
        F.col(EXTRA_FIELDS)
        .cast(schema)
        .cast(_deduplicate_field_names(schema, base_cols))
    )
    return properties.select(*base_cols, F.inline(F.array(typed_fields)))


def infer_extra_fields_schema(
    properties: DataFrame, most_names: int = MAX_FIELD_NAMES
) -> StructType:
    """Infer a schema that fits the ``extra_fields`` of every row.

    If IDs are used as JSON keys, the schema grows with the row count. Distinct field names are therefore
    counted before any schemas are merged, and a ``ValueError`` is raised if there are more than
    ``most_names``. Use ``fields.flatten_extra_fields`` to list such fields as rows instead.
    """
    field_names = F.explode(
        F.regexp_extract_all(
            F.schema_of_variant(EXTRA_FIELDS), F.lit(_FIELD_NAME_PATTERN), 0
        )
    )
    if (name_count := properties.select(field_names).distinct().count()) > most_names:
        raise ValueError(
            f"the extra fields have {name_count} different names, more than the {most_names} allowed"
        )
    merged_ddl = properties.agg(F.schema_of_variant_agg(EXTRA_FIELDS)).first()[0]
    schema = DataType.fromDDL(_SCHEMA_TOKEN_PATTERN.sub(_to_column_type, merged_ddl))
    return schema if isinstance(schema, StructType) else StructType()


def _to_column_type(part: re.Match) -> str:
    return "DOUBLE" if part["fraction"] else _COLUMN_TYPES.get(part[0], part[0])


def _deduplicate_field_names(
    data_type: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    """Add a numeric suffix to field names that collide case-insensitively.

    JSON keys are case-sensitive, unlike column names in Spark, Parquet writers and most databases.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {"", *map(str.lower, reserved_names)}
    renamed_fields = []
    for field in data_type:
        candidates = chain(
            [field.name], (f"{field.name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        renamed_fields.append(
            StructField(name, _deduplicate_field_names(field.dataType))
        )
    return StructType(renamed_fields)
