"""Time dimensions: one row per hour, with its key and calendar attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import HOUR, from_epoch_seconds, hour_key, period_index
from kerbside.operators.reshape import with_columns_no_pushdown

COLUMNS = {
    "time_id": "int",
    "year": "int",
    "month": "int",
    "day": "int",
    "hour": "int",
    "date": "date",
}


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the time dimension ``COLUMNS``, derived from the epoch seconds in the ``second`` column."""
    timestamp = from_epoch_seconds("second")
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": F.day,
        "hour": F.hour,
        "date": F.to_date,
    }
    return df.withColumns(
        {
            "time_id": hour_key("second"),
            **{name: fn(timestamp) for name, fn in extractors.items()},
        }
    )


def build_time_dimension(df: DataFrame, epoch_seconds: Column, *per: str) -> DataFrame:
    """Return the distinct hours of ``epoch_seconds`` for each ``per`` group, dropping those with a null hour key."""
    hours_df = df.select(
        period_index(epoch_seconds, HOUR).alias("hour_no"), *per
    ).distinct()
    hour_starts_df = with_columns_no_pushdown(
        hours_df, {"second": F.col("hour_no") * HOUR}
    )
    return (
        add_calendar_columns(hour_starts_df)
        .dropna(subset="time_id")
        .selectExpr(*COLUMNS, *per)
    )
