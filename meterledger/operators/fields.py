"""Profiling of the fields, types and values in the JSON inputs, used to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from meterledger.functions.documents import (
    VARIANT_TEXTS,
    json_array_size,
    json_document,
    skeleton,
)
from meterledger.operators.responses import HTTP_OK
from meterledger.schemas import EXTRA_FIELDS, PROPERTY, PROPERTY_JSON
from meterledger.sources.scratch import materialize

SOURCE_KEY = ["source_table", "run_date"]
FIELDS_SCHEMA = "array<struct<path: string, value: string>>"
NODES_SCHEMA = "array<struct<path: string, value: variant, type: string>>"


def extract_file_records(files: DataFrame) -> DataFrame:
    """Return the ``skeleton`` of each JSON object in files holding a single object or an array of only objects."""
    text = F.col("file_text")
    is_single_object = text.rlike(r"^\s*\{")
    is_parsable = F.when(
        is_single_object, json_document(text, PROPERTY_JSON).isNotNull()
    ).otherwise(json_array_size(text).isNotNull())
    elements = _parse_array_elements(
        F.when(is_single_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    )
    parsed_df = files.select(F.when(is_parsable, elements).alias("elements"))
    has_only_objects = F.forall(
        "elements", lambda element: _is_object(element).eqNullSafe(True)
    )
    return parsed_df.select(
        F.lit("property_files").alias("source_table"),
        F.lit(None).cast("date").alias("run_date"),
        F.explode_outer(F.when(has_only_objects, F.col("elements"))).alias("skeleton"),
    ).where(_is_object(F.col("skeleton")))


def extract_response_records(responses: DataFrame) -> DataFrame:
    """Return the ``skeleton`` of each object in successful responses whose body is a well-formed JSON array."""
    body = F.col("response_body")
    return (
        responses.where(F.col("http_status") == HTTP_OK)
        .select(
            F.lit("api_responses").alias("source_table"),
            F.col("end_date").alias("run_date"),
            F.explode_outer(
                F.when(json_array_size(body).isNotNull(), _parse_array_elements(body))
            ).alias("skeleton"),
        )
        .where(_is_object(F.col("skeleton")))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the count and ``share`` of ``records`` per source, run date, field path and JSON type.

    Nested objects are traversed to any depth; arrays are not. Most records share a few skeletons,
    so skeletons are counted first, with partial aggregation before the shuffle, and only the
    distinct ones are parsed.
    """
    skeleton_counts_df = records.groupBy(*SOURCE_KEY, "skeleton").agg(
        F.count("*").alias("records")
    )
    # Emit an extra null-path row per skeleton; summing those rows gives the total record count.
    entries = F.array_append(_extract_typed_fields(F.col("skeleton")), F.lit(None))
    field_counts_df = (
        skeleton_counts_df.select(
            *SOURCE_KEY, "records", F.inline(entries).alias("field_path", "json_type")
        )
        .groupBy(*SOURCE_KEY, "field_path", "json_type")
        .agg(F.sum("records").alias("records"))
    )
    field_counts_df = materialize(field_counts_df, "fields")
    totals_df = field_counts_df.where("json_type IS NULL").select(
        F.struct(*SOURCE_KEY).alias("source"), "records"
    )
    return (
        field_counts_df.where("json_type IS NOT NULL")
        .withColumn("source", F.struct(*SOURCE_KEY))
        .join(totals_df.toDF("source", "all_records"), "source")
        .select(
            *field_counts_df.columns,
            (F.col("records") / F.col("all_records")).alias("share"),
        )
    )


def flatten_extra_fields(properties: DataFrame) -> DataFrame:
    """Flatten each property's ``extra_fields`` into one row per string, boolean or number, at any depth.

    ``field_path`` joins keys and array indices with dots. Numbers go in ``number_value`` and other values in
    ``text_value``. A property with no such values yields a single row with nulls. No shuffle is required.
    """
    is_text = F.col("type").isin(*VARIANT_TEXTS)
    value = F.col("value")
    return properties.select(
        *PROPERTY.names, F.inline_outer(_leaves(F.col(EXTRA_FIELDS)))
    ).select(
        *PROPERTY.names,
        F.col("path").alias("field_path"),
        F.when(is_text, value.cast("string")).alias("text_value"),
        F.when(~is_text, value.cast("double")).alias("number_value"),
    )


def _leaves(document: Column) -> Column:
    """Return the non-null scalar nodes of a VARIANT as ``NODES_SCHEMA``, expanding one level per iteration."""

    def is_container(node: Column) -> Column:
        return node["type"].contains("<")

    def get_children(node: Column) -> Column:
        def build_child(key: Column, value: Column) -> Column:
            return F.struct(
                F.concat_ws(".", node["path"], key), value, F.schema_of_variant(value)
            )

        fields = F.map_entries(node["value"].try_cast("map<string, variant>"))
        elements = node["value"].try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                fields, lambda field: build_child(field["key"], field["value"])
            ).cast(NODES_SCHEMA),
            F.transform(
                elements, lambda element, index: build_child(index, element)
            ).cast(NODES_SCHEMA),
        )

    def expand_level(levels: Column, _: Column) -> Column:
        containers = F.filter(F.element_at(levels, -1), is_container)
        expanded = F.array_append(
            levels, F.flatten(F.transform(containers, get_children))
        )
        return F.when(F.array_size(F.element_at(levels, -1)) > 0, expanded).otherwise(
            levels
        )

    root = F.array(
        F.array(F.struct(F.lit(None), document, F.schema_of_variant(document)))
    )
    iterations = F.array_repeat(
        F.lit(0), F.regexp_count(F.to_json(document), F.lit(r"[{\[]"))
    )
    nodes = F.flatten(
        F.aggregate(iterations, root.cast(f"array<{NODES_SCHEMA}>"), expand_level)
    )
    return F.filter(nodes, lambda node: ~is_container(node) & (node["type"] != "VOID"))


def _parse_array_elements(array_text: Column) -> Column:
    return json_document(skeleton(array_text), ArrayType(StringType()))


def _is_object(value: Column) -> Column:
    return value.startswith("{")


def _extract_typed_fields(record: Column) -> Column:
    """Return the distinct (path, type) pairs in a skeleton, expanding one level of objects per iteration."""

    def expand_objects(acc: Column, _: Column) -> Column:
        objects = F.filter(acc["last"], lambda field: _is_object(field["value"]))
        child_fields = F.flatten(F.transform(objects, _parse_object_fields)).cast(
            FIELDS_SCHEMA
        )
        return F.struct(
            child_fields.alias("last"), F.concat(acc["all"], child_fields).alias("all")
        )

    root = F.array(F.struct(F.lit(None), record)).cast(FIELDS_SCHEMA)
    initial_state = F.struct(
        root.alias("last"), F.array().cast(FIELDS_SCHEMA).alias("all")
    )
    iterations = F.array_repeat(F.lit(0), F.regexp_count(record, F.lit(r"\{")))
    fields = F.aggregate(iterations, initial_state, expand_objects)["all"]
    typed_fields = F.transform(
        fields, lambda field: F.struct(field["path"], _infer_json_type(field["value"]))
    )
    return F.array_distinct(typed_fields)


def _parse_object_fields(parent: Column) -> Column:
    """Parse the fields of a JSON object, keeping the last occurrence of each duplicate key."""

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(entries["key"], index + 2, F.array_size(entries)), entry["key"]
            )

        return F.transform(
            F.filter(entries, is_last_occurrence),
            lambda entry: F.struct(
                F.concat_ws(".", parent["path"], entry["key"]), entry["value"]
            ),
        )

    entries = F.map_entries(F.from_json(parent["value"], "map<string, string>"))
    return F.transform(F.array(entries), deduplicate_keys)[0]


def _infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a skeleton value. Relies on every string in a skeleton being empty."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(_is_object(value), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
