"""Raw layer audits: detect unusable files and schema drift in the feeds' JSON."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.functions.hashing import strict_hash
from kerbside.functions.json_text import is_object, parse_document
from kerbside.operators.reshape import union_all, with_columns_no_pushdown
from kerbside.session import temporary_setting
from kerbside.sinks.append_table import AppendTable
from kerbside.sources import raw_layer
from kerbside.sources.tables import read_raw_file_table

_FILE_COLUMNS = ("feed", "file_path", "landed_at")
# Maps the first character of a JSON value to its type. Any other character indicates a number.
_JSON_TYPES = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark, path, "file_path string, state string, file_text string, id string"
    )


def audit_files(files: DataFrame, quarantine: AppendTable) -> DataFrame:
    """Return one audit row per file, and append corrupt and stray files to ``quarantine`` for inspection."""
    is_unusable = F.col("state").isin("corrupt", "stray")
    audit_df = scratch.materialize(
        raw_layer.parse_files(raw_layer.locate(files)).select(
            "file_path",
            "feed",
            "stop_id",
            "landed_at",
            "state",
            F.coalesce(F.array_size("records"), F.lit(0))
            .cast("long")
            .alias("record_count"),
            F.octet_length("file_text").cast("long").alias("size_bytes"),
            F.when(is_unusable, F.col("file_text")).alias("file_text"),
        )
    )
    quarantine.append_new(
        audit_df.filter(is_unusable).withColumn(
            "id", strict_hash("file_path", "file_text")
        )
    )
    return audit_df.drop("file_text")


def _explode_children(containers: DataFrame) -> DataFrame:
    """Explode one level of object members and array elements. Only object members extend ``field_path``."""
    children = containers.sparkSession.tvf.variant_explode(F.col("container").outer())
    first_character = F.left(F.to_json("value"), F.lit(1))
    type_map = F.create_map(*map(F.lit, chain(*_JSON_TYPES.items())))
    typed_df = with_columns_no_pushdown(
        containers.select(*_FILE_COLUMNS, "field_path", "container").lateralJoin(
            children
        ),
        {
            "json_type": F.coalesce(
                F.try_element_at(type_map, first_character), F.lit("number")
            )
        },
    )
    is_member = F.col("key").isNotNull()
    return typed_df.select(
        *_FILE_COLUMNS,
        F.when(is_member, F.concat_ws(".", "field_path", "key"))
        .otherwise(F.col("field_path"))
        .alias("field_path"),
        is_member.alias("is_member"),
        "json_type",
        F.when(F.col("json_type").isin("array", "object"), F.col("value")).alias(
            "container"
        ),
    )


def _parse_variant_records(files: DataFrame) -> DataFrame:
    """Parse the valid files into one variant row per record."""
    feed_files = raw_layer.locate(files).filter(F.col("feed").isNotNull())
    parsed_df = with_columns_no_pushdown(
        feed_files, {"document": parse_document(F.col("file_text"))}
    )
    records = F.coalesce(
        F.col("document").try_cast("array<variant>"), F.array("document")
    )
    all_objects = F.forall(
        "records", lambda record: F.coalesce(is_object(record), F.lit(False))
    )
    return (
        with_columns_no_pushdown(parsed_df, {"records": records})
        .filter(all_objects)
        .select(
            *_FILE_COLUMNS,
            F.lit(None).cast("string").alias("field_path"),
            F.explode("records").alias("container"),
        )
    )


def _materialize_variants(containers: DataFrame) -> tuple[DataFrame, int]:
    # The next level reads whole variants, so shredding them into Parquet columns would only add overhead.
    with temporary_setting(
        containers.sparkSession, "spark.sql.variant.writeShredding.enabled", False
    ):
        return scratch.materialize_with_count(containers)


def build_field_history(files: DataFrame) -> DataFrame:
    """Return counts and first and last landing times per feed, field path and JSON type, including nested fields.

    Each file is parsed once, then flattened one level at a time until no arrays or objects remain. A duplicate key
    within an object is counted once, using its last value.
    """
    with temporary_setting(
        files.sparkSession, "spark.sql.variant.allowDuplicateKeys", True
    ):
        containers, container_count = _materialize_variants(
            _parse_variant_records(files)
        )
    levels = []
    while container_count or not levels:
        levels.append(_explode_children(containers))
        containers, container_count = _materialize_variants(
            levels[-1].filter("container IS NOT NULL")
        )
    counts_by_file = (
        union_all(levels)
        .filter("is_member")
        .groupBy(*_FILE_COLUMNS, "field_path", "json_type")
        .count()
    )
    return counts_by_file.groupBy("feed", "field_path", "json_type").agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def raw_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the source, state and size of every raw file. Unusable files are quarantined at ``output``."""
    quarantine = quarantine_table(
        spark, output or scratch.new_scratch_path(spark, "file_quarantine")
    )
    return audit_files(read_raw_file_table(spark, data_dir), quarantine)


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's observed schema, showing when fields were added, removed or changed type."""
    return build_field_history(read_raw_file_table(spark, data_dir))
