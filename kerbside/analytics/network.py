"""Graph analytics on the stop network: connected components, shortest paths from the hub, and centrality."""

from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cleaning.arrivals import (
    RUN_KEY,
    get_final_arrivals,
    hops,
    predictions,
    with_trip_start,
)
from kerbside.frames import create_local_df
from kerbside.functions.times import from_epoch_seconds
from kerbside.operators.graphs import connected_components, pagerank
from kerbside.operators.reshape import union_all
from kerbside.operators.skew import salted_join
from kerbside.scratch import materialize, materialize_with_count
from kerbside.sources.feeds import ARRIVALS
from kerbside.sources.tables import read_feed

# Default journey origin and start time.
HUB_STATION_ID = "ST00000000H"
JOURNEY_START = datetime(2026, 3, 31, 7)


def get_stop_line_pairs(feed: DataFrame) -> DataFrame:
    """Return the distinct (stop, line) pairs. ``line_id`` is null for predictions without a line.

    The graph is bipartite: stops link only to lines, so a line with n stops needs n rows rather than n^2 pairs.
    """
    pairs = (
        predictions(feed)
        .filter(F.col("station_id").isNotNull())
        .select("station_id", "line_id")
    )
    return materialize(pairs.distinct())


def find_connected_components(stop_lines: DataFrame) -> DataFrame:
    """Label each stop with the ID (lowest stop ID) and size of its connected component."""
    stop = F.concat(F.lit("S"), "station_id")
    line = F.concat(F.lit("L"), "line_id")
    labels = connected_components(
        stop_lines.select(stop.alias("source"), F.coalesce(line, stop).alias("target"))
    )
    station_id = F.when(F.col("node").startswith("S"), F.substr("node", F.lit(2)))
    members = materialize(labels.select(station_id.alias("station_id"), "label"))
    components = members.groupBy("label").agg(
        F.min("station_id").alias("component_id"),
        F.count("station_id").alias("component_stops"),
        F.count_if(F.col("station_id").isNull()).alias("component_lines"),
    )
    stops = members.filter(F.col("station_id").isNotNull())
    return salted_join(stops, materialize(components), ["label"]).drop("label")


def compute_min_rides(stop_lines: DataFrame, origin: str) -> DataFrame:
    """Compute the minimum number of rides from ``origin`` to each stop, or null if it is unreachable.

    Uses breadth-first search. One ride from a stop at distance n leads to distance n - 1, n or n + 1, so the
    anti-join that finds new stops needs only the last two layers rather than the full visited set.
    """
    stops = stop_lines.select("station_id").distinct()
    layers = [
        create_local_df(
            stop_lines.sparkSession, "station_id string, rides int", [(origin, 0)]
        )
    ]
    for rides in count(1):
        lines = (
            stop_lines.join(layers[-1], "station_id", "left_semi")
            .select("line_id")
            .distinct()
        )
        reached = (
            stop_lines.join(lines, "line_id", "left_semi")
            .select("station_id")
            .distinct()
        )
        unvisited = reached.join(
            union_all(layers[-2:]), "station_id", "left_anti"
        ).withColumn("rides", F.lit(rides))
        layer, layer_size = materialize_with_count(unvisited)
        if not layer_size:
            break
        layers.append(layer)
    return stops.join(union_all(layers), "station_id", "left")


def compute_earliest_arrivals(
    arrivals: DataFrame, origin: str, start: datetime
) -> DataFrame:
    """Compute the earliest arrival at each reachable stop for a journey from ``origin`` beginning at ``start``.

    Each round scans the trips that can be boarded at stops improved in the previous round, through to their
    last stops (as in RAPTOR; Delling, Pajor and Werneck, 2012). This takes one round per transfer rather than
    per stop.
    """
    start_second = int(start.replace(tzinfo=UTC).timestamp())
    trip_key = [*RUN_KEY, "trip_start"]
    trip_hops = materialize(
        with_trip_start(hops(arrivals.filter(F.col("second") >= start_second)))
    )
    best_arrivals = create_local_df(
        arrivals.sparkSession,
        "station_id string, reached bigint, improved boolean",
        [(origin, start_second, True)],
    )
    departure_counts = materialize(trip_hops.groupBy("from_station_id").count())
    improved_count = 1
    while improved_count:
        frontier = best_arrivals.filter("improved").select(
            F.col("station_id").alias("from_station_id"), "reached"
        )
        outgoing_hops = salted_join(
            trip_hops, frontier, ["from_station_id"], counts=departure_counts
        )
        boardable_hops = outgoing_hops.filter(F.col("departs") >= F.col("reached"))
        boardings = boardable_hops.groupBy(*trip_key).agg(
            F.min("departs").alias("boarded")
        )
        reachable_hops = trip_hops.join(boardings, trip_key).filter(
            F.col("departs") >= F.col("boarded")
        )
        candidate_arrivals = reachable_hops.select(
            F.col("to_station_id").alias("station_id"), "arrives"
        )
        best = F.min("reached")
        candidate = F.min("arrives")
        merged = (
            union_all([best_arrivals, candidate_arrivals])
            .groupBy("station_id")
            .agg(
                F.least(best, candidate).alias("reached"),
                (best.isNull() | (candidate < best)).alias("improved"),
            )
        )
        best_arrivals, improved_count = materialize_with_count(merged, "improved")
    return best_arrivals.select(
        "station_id",
        from_epoch_seconds("reached").alias("reached_at"),
        (F.col("reached") - start_second).alias("travel_seconds"),
    )


def compute_stop_pagerank(arrivals: DataFrame) -> DataFrame:
    """Compute each stop's PageRank and outgoing hop count in the graph of vehicle hops."""
    edges = materialize(
        hops(arrivals)
        .groupBy(
            F.col("from_station_id").alias("source"),
            F.col("to_station_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("hops_out")
    )
    return (
        pagerank(edges)
        .join(out_weights, "node", "left")
        .select(
            F.col("node").alias("station_id"),
            "score",
            F.coalesce("hops_out", F.lit(0)).alias("hops_out"),
        )
    )


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the network's connected components: groups of stops linked by any sequence of lines."""
    return find_connected_components(
        get_stop_line_pairs(read_feed(spark, data_dir, ARRIVALS))
    )


def fewest_rides_from_hub(
    spark: SparkSession, data_dir: str, hub: str = HUB_STATION_ID
) -> DataFrame:
    """Report the minimum number of rides from the hub to each stop."""
    return compute_min_rides(
        get_stop_line_pairs(read_feed(spark, data_dir, ARRIVALS)), hub
    )


def earliest_arrival_from_hub(
    spark: SparkSession,
    data_dir: str,
    hub: str = HUB_STATION_ID,
    start: datetime = JOURNEY_START,
) -> DataFrame:
    """Report journey times from the hub to every reachable stop, based on observed service."""
    return compute_earliest_arrivals(
        get_final_arrivals(read_feed(spark, data_dir, ARRIVALS)), hub, start
    )


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stop's PageRank centrality in the graph of vehicle hops."""
    return compute_stop_pagerank(
        get_final_arrivals(read_feed(spark, data_dir, ARRIVALS))
    )
