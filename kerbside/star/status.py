"""Star schema for the line status feed, built from dated notices. Each key keeps its latest version by landing time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cleaning.notices import explode_validity_periods
from kerbside.functions.hashing import content_hash
from kerbside.functions.times import hour_key, parse_epoch_seconds
from kerbside.operators.ranking import latest_per_key
from kerbside.sources.feeds import STATUS
from kerbside.sources.tables import read_feed
from kerbside.star import hours
from kerbside.star.model import Star, StarTable

# Business key columns, in the order in which they are hashed into fact_tube_status_id.
FACT_KEY = ("line_id", "start_time_id", "end_time_id", "status")


def notice_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate dated notices across polls, returning each distinct version with its latest landing time."""
    periods_df = explode_validity_periods(feed)
    return periods_df.groupBy(*periods_df.drop("landed_at").columns).agg(
        F.max("landed_at").alias("landed_at")
    )


def with_time_ids(notices: DataFrame) -> DataFrame:
    """Add the start and end hour keys of each validity period."""
    parsed_df = notices.withColumns(
        {
            "start": parse_epoch_seconds("from_date"),
            "end": parse_epoch_seconds("to_date"),
        }
    )
    return parsed_df.withColumns(
        {"start_time_id": hour_key("start"), "end_time_id": hour_key("end")}
    )


def with_business_key(facts_df: DataFrame) -> DataFrame:
    """Add the business key hash, which stays the same when a notice's reason changes."""
    return facts_df.withColumn("fact_tube_status_id", content_hash(*FACT_KEY))


def _build_facts(notices: DataFrame, *per: str) -> DataFrame:
    return with_business_key(
        latest_per_key(
            with_time_ids(notices), [*FACT_KEY, *per], ["landed_at", "reason"]
        )
    )


def _build_time_dimension(notices: DataFrame, *per: str) -> DataFrame:
    boundaries_df = notices.select(
        F.explode(F.array("from_date", "to_date")).alias("boundary"), *per
    )
    return hours.build_time_dimension(
        boundaries_df, parse_epoch_seconds("boundary"), *per
    )


DIM_LINE = StarTable(
    name="dim_line",
    columns={"line_id": "string", "line_name": "string", "mode": "string"},
    keys=("line_id",),
    select=lambda notices, *per: latest_per_key(
        notices, ["line_id", *per], ["landed_at", "line_name", "mode"]
    ),
    recency=("landed_at",),
)

DIM_TIME = StarTable(
    name="dim_time",
    columns=hours.COLUMNS,
    keys=("time_id",),
    select=_build_time_dimension,
)

FACT = StarTable(
    name="fact_status",
    columns={
        "line_id": "string",
        "status": "string",
        "reason": "string",
        "start_time_id": "int",
        "end_time_id": "int",
        "fact_tube_status_id": "string",
    },
    keys=FACT_KEY,
    select=_build_facts,
    recency=("landed_at",),
    references={
        "line_id": DIM_LINE,
        "start_time_id": DIM_TIME,
        "end_time_id": DIM_TIME,
    },
    hour_at=-2,
)

STAR = Star(STATUS, notice_versions, (DIM_LINE, DIM_TIME, FACT), cache_clean=True)


def _build(table: StarTable, spark: SparkSession, data_dir: str) -> DataFrame:
    return table.build(STAR.clean(read_feed(spark, data_dir, STATUS)))


def status_dim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that has had a dated notice, with its latest name and mode."""
    return _build(DIM_LINE, spark, data_dir)


def status_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which any version of a notice starts or ends."""
    return _build(DIM_TIME, spark, data_dir)


def status_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notice per line, status, start hour and end hour, with its latest reason."""
    return _build(FACT, spark, data_dir)
