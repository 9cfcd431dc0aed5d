"""Migration from a legacy loader: reconcile its tables against a rebuild, then import them and resume loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.functions.hashing import joined_text
from kerbside.operators.quality import first_matching_case
from kerbside.operators.reshape import union_all
from kerbside.plans.warehouse import Warehouse, run_no_from_clock
from kerbside.sinks.keyed_table import publish
from kerbside.sources.tables import read_feeds
from kerbside.star.registry import (
    STARS,
    TABLES,
    StarDataFrames,
    union_with_table_labels,
)
from kerbside.steps import run_concurrently

_RECONCILIATION_KEYS = ("feed", "table_name", "key")


def read_old_tables(spark: SparkSession, data_dir: str) -> StarDataFrames:
    """Read the legacy ``old_<feed>_<table>`` tables from a data directory."""
    return {
        (feed, table.name): spark.read.schema(f"id string, {table.ddl}").parquet(
            f"{data_dir}/old_{feed}_{table.name}.parquet"
        )
        for feed, table in TABLES
    }


def rebuild(spark: SparkSession, records: dict[str, DataFrame]) -> StarDataFrames:
    """Rebuild all star tables for the given feeds, with one row per key."""

    def clean_feed(feed: str) -> DataFrame:
        clean_df = STARS[feed].clean(records[feed])
        return scratch.materialize(clean_df) if STARS[feed].cache_clean else clean_df

    cleaned_feeds = zip(records, run_concurrently(spark, records, clean_feed))
    return {
        (feed, table.name): table.select(df)
        for feed, df in cleaned_feeds
        for table in STARS[feed].tables
    }


def _to_json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _serialize_tables(tables: StarDataFrames, is_old: bool) -> DataFrame:
    """Serialize each row's ``key`` and ``content`` as JSON, so all tables share one schema and nulls are preserved."""
    return union_with_table_labels(
        tables,
        lambda table: [
            _to_json(*table.keys).alias("key"),
            _to_json(*table.columns).alias("content"),
        ],
    ).withColumn("is_old", F.lit(is_old))


def reconcile(
    old_tables: StarDataFrames, new_tables: StarDataFrames, findings_path: str
) -> DataFrame:
    """Count each table's keys by how their legacy versions compare with the rebuilt row. Ids are ignored.

    Every legacy version of a key that would change or be lost is written to ``findings_path`` with the rebuilt row.
    """
    versions_df = scratch.materialize(
        union_all(
            [
                _serialize_tables(old_tables, is_old=True),
                _serialize_tables(new_tables, is_old=False),
            ]
        )
        .groupBy(*_RECONCILIATION_KEYS, "content")
        .agg(
            F.count_if("is_old").alias("old_rows"),
            F.bool_or(~F.col("is_old")).alias("is_new"),
        )
    )
    is_old = F.col("old_rows") > 0
    is_new = F.col("is_new")
    match_status = first_matching_case(
        {
            "only_new": ~F.bool_or(is_old),
            "only_old": ~F.bool_or(is_new),
            "differs": ~F.bool_or(is_old & is_new),
            "same": F.count("*") == 1,
            "among_versions": F.lit(True),
        }
    )
    key_status_df = scratch.materialize(
        versions_df.groupBy(*_RECONCILIATION_KEYS).agg(
            match_status.alias("verdict"),
            F.count_if(is_old).alias("old_versions"),
            F.sum("old_rows").alias("old_rows"),
        )
    )
    findings_df = (
        key_status_df.filter(F.col("verdict").isin("differs", "only_old"))
        .select(*_RECONCILIATION_KEYS, "verdict")
        .join(
            versions_df.filter(is_new).selectExpr(
                *_RECONCILIATION_KEYS, "content AS new_content"
            ),
            list(_RECONCILIATION_KEYS),
            "left",
        )
        .join(
            versions_df.filter(is_old).selectExpr(
                *_RECONCILIATION_KEYS, "content AS old_content", "old_rows"
            ),
            list(_RECONCILIATION_KEYS),
        )
    )
    publish(findings_df, findings_path, [*_RECONCILIATION_KEYS, "old_content"])
    sum_aggs = (F.sum(name).alias(name) for name in ("old_versions", "old_rows"))
    return key_status_df.groupBy("feed", "table_name", "verdict").agg(
        F.count("*").alias("key_count"), *sum_aggs
    )


def reconcile_refined_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the legacy tables against a rebuild and write rows that would change or be lost to ``output``."""
    rebuilt_tables = rebuild(spark, read_feeds(spark, data_dir))
    return reconcile(
        read_old_tables(spark, data_dir),
        rebuilt_tables,
        output or scratch.new_scratch_path(spark, "findings"),
    )


def adopt_refined_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the legacy tables, load the feeds into them, and return each stored row with its origin."""
    warehouse = Warehouse.for_job(spark, output)
    old_tables = read_old_tables(spark, data_dir)
    warehouse.adopt_tables(old_tables)
    last_run_no = warehouse.stored_ids().agg(F.max("run_no")).first()[0] or 0
    warehouse.load(read_feeds(spark, data_dir), run_no_from_clock())
    stored_df = union_with_table_labels(
        warehouse.read_all(),
        lambda table: ["id", joined_text(*table.columns).alias("content"), "run_no"],
    )
    join_keys = ["feed", "table_name", "id"]
    old_counts_df = (
        union_with_table_labels(old_tables, lambda _: ["id"])
        .groupBy(join_keys)
        .agg(F.count("*").alias("old_rows"))
    )
    # All legacy ids were stored before the load, so newly appended rows cannot match one and can skip the join.
    is_appended = F.zeroifnull("run_no") > last_run_no
    result_df = union_all(
        [
            stored_df.filter(~is_appended).join(old_counts_df, join_keys, "left"),
            stored_df.filter(is_appended),
        ]
    )
    return result_df.drop("run_no").fillna({"old_rows": 0})
