"""Classify feed API responses to separate usable payloads from failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.json_text import count_entries
from kerbside.operators.quality import first_matching_case
from kerbside.operators.reshape import with_columns_no_pushdown

# Identifies a polled source: a feed, or one stop of the arrivals feed.
SOURCE_KEY = ("feed", "stop_id")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the payload entry count (``entries``), a classification (``verdict``) and a failure flag (``fails``).

    A response is 'failed' after a timeout or an HTTP error, and 'invalid' if its body is not a JSON document,
    such as an error page sent with status 200. An 'empty' response is not a failure: a stop may have no service.
    """
    is_http_ok = F.coalesce(F.col("http_status") < 400, F.lit(False))
    entry_count = F.col("entries")
    verdict = first_matching_case(
        {
            "failed": ~is_http_ok,
            "invalid": entry_count.isNull(),
            "empty": entry_count == 0,
            "usable": F.lit(True),
        }
    )
    counted_df = with_columns_no_pushdown(
        responses, {"entries": F.when(is_http_ok, count_entries(F.col("payload")))}
    )
    return counted_df.withColumns({"verdict": verdict, "fails": entry_count.isNull()})
