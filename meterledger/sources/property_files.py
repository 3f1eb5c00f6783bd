"""Read and parse the property list, delivered as multi-line JSON files with one document per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.functions.documents import (
    LAST_KEY_COUNTS,
    json_document,
    parse_json_objects,
)
from meterledger.schemas import (
    EXTRA_FIELDS,
    PROPERTY,
    PROPERTY_FILE,
    PROPERTY_JSON,
    TEXT,
    nullable_columns,
)
from meterledger.session import with_settings
from meterledger.sources.frames import create_small_df
from meterledger.sources.json_parts import CHUNK_BYTES, FEW_ROWS, json_parts
from meterledger.sources.scratch import ScratchTable


def read_delivery(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the delivered files into rows of file ID, name and text.

    ``path`` is a JSON file, a folder of JSON files, or a ``.parquet`` archive that already contains such rows.
    An archive is the best way to store a delivery of very many small files.

    A large file is read in parallel and returned as multiple rows of about ``chunk_bytes``, each a standalone
    JSON array. If any part is malformed, the file is returned as a single row with empty text instead.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(PROPERTY_FILE).parquet(path)
    with json_parts(spark, path, chunk_bytes) as parts_df:
        is_valid = (F.col("parts") == 1) | (
            F.array_size(_listed(F.col("text"))) > 0
        ).eqNullSafe(True)
        validated_df = parts_df.select(
            _normalize_path("path").alias("path"), "text", is_valid.alias("sound")
        )
        validated_df = ScratchTable(validated_df, "delivery", FEW_ROWS).rows
    # Broadcast, since shuffling by path would send a whole file to one task.
    # The set of corrupt paths is smaller than Spark's own file listing.
    corrupt_paths_df = F.broadcast(
        validated_df.where("NOT sound").select("path").distinct()
    )
    valid_df = validated_df.join(corrupt_paths_df, "path", "left_anti").drop("sound")
    # Scans skip zero-byte files, which failed exports often produce, so recover them from the file listing.
    listing_df = create_small_df(
        spark, zip(spark.read.text(path).inputFiles()), nullable_columns(path=TEXT)
    )
    listing_df = listing_df.withColumn("path", _normalize_path("path"))
    invalid_df = listing_df.join(
        valid_df.select("path").distinct(), "path", "left_anti"
    ).withColumn("text", F.lit(""))
    return valid_df.unionByName(invalid_df).select(
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("text").alias("file_text"),
    )


def _normalize_path(uri: str) -> Column:
    """Percent-decode the URI and normalize an empty host from ``:///`` to ``:/``."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), ":///", ":/"
    )


def parse_property_files(files_df: DataFrame, extra_fields: bool = False) -> DataFrame:
    """Parse the files into one row per property, plus one ``malformed`` row per invalid file.

    A valid file contains an array of objects or a single object. A corrupt file is rejected entirely,
    including its leading objects, because a partial list would look like a complete list of fewer buildings.

    ``extra_fields`` adds a VARIANT column of that name containing all fields outside the schema, with their
    nesting and types preserved. For duplicate keys at any depth, the last value is kept.
    """
    text = F.col("file_text")
    entries = F.coalesce(_listed(text), F.array(F.lit(None).cast(PROPERTY_JSON)))
    if extra_fields:
        df = with_settings(files_df, LAST_KEY_COUNTS).withColumn("entry", entries)
        df = df.withColumn(
            EXTRA_FIELDS,
            F.when(F.get("entry", 0).isNotNull(), _extract_extra_fields(text)),
        )
        exploded_df = df.select(
            "file_id",
            F.inline(F.arrays_zip("entry", F.coalesce(EXTRA_FIELDS, F.array()))),
        )
        exploded_df = exploded_df.toDF("file_id", "entry", EXTRA_FIELDS)
    else:
        exploded_df = files_df.select("file_id", F.explode(entries).alias("entry"))
    return exploded_df.select(
        "file_id",
        F.col("entry.locationName").alias("location_name"),
        F.col("entry.propertyCode").alias("property_code"),
        F.col("entry.propertyName").alias("property_name"),
        F.col("entry").isNull().alias("malformed"),
        *exploded_df.columns[2:],
    )


def select_listed_properties(entries_df: DataFrame) -> DataFrame:
    """Select the raw, uncleansed properties from the output of ``parse_property_files``, dropping malformed rows."""
    extra_columns = [EXTRA_FIELDS] if EXTRA_FIELDS in entries_df.columns else []
    return entries_df.where(~F.col("malformed")).select(*PROPERTY.names, *extra_columns)


def _is_single_object(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def _listed(text: Column) -> Column:
    """Parse the JSON text into an array of property structs, or null if it is malformed."""
    single_object = F.array(json_document(text, PROPERTY_JSON))
    parsed = F.when(_is_single_object(text), single_object).otherwise(
        parse_json_objects(text, PROPERTY_JSON)
    )
    return F.transform(
        F.array(parsed), lambda objects: F.when(F.forall(objects, F.isnotnull), objects)
    )[0]


def _extract_extra_fields(text: Column) -> Column:
    """Return one VARIANT per object in valid JSON text, excluding the fields that have their own columns."""
    json_array = F.when(
        _is_single_object(text), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)

    def drop_known_fields(fields: Column) -> Column:
        return F.to_variant_object(
            F.map_filter(fields, lambda key, _: ~key.isin(PROPERTY_JSON.names))
        )

    return F.transform(
        F.parse_json(json_array).cast("array<map<string, variant>>"), drop_known_fields
    )
