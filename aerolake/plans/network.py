"""Route-graph and travel-group analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.graph import bounded_reachability, connected_components, weighted_pagerank
from aerolake.sources.bookings import valid_events
from aerolake.sources.tables import Tables


def travel_groups_of(lines: DataFrame) -> DataFrame:
    """Passengers linked through shared booking events, directly or through others.

    Each event links its passengers to the event's smallest passenger id (a
    star, not all pairs), which keeps the edge count linear in the entries.
    Returns ``uci, group_id`` (smallest id of the group) and ``group_size``.
    """
    entries = (
        valid_events(lines)
        .select("file_name", "line_no", F.explode("passengers").alias("p"))
        .select("file_name", "line_no", F.col("p.uci").alias("uci"))
        .where(F.col("uci").isNotNull())
    )
    hub = entries.groupBy("file_name", "line_no").agg(F.min("uci").alias("hub"))
    edges = (
        entries.join(hub, ["file_name", "line_no"])
        .where(F.col("uci") != F.col("hub"))
        .select(F.col("uci").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    nodes = entries.select(F.col("uci").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("uci"), F.col("component").alias("group_id"), "group_size"
    )


def reachable_airports_of(flights: DataFrame, origin_country: str, max_legs: int) -> DataFrame:
    edges = flights.where(F.col("originAirport").isNotNull() & F.col("destinationAirport").isNotNull()).select(
        F.col("originAirport").alias("src"), F.col("destinationAirport").alias("dst")
    )
    starts = flights.where(
        (F.col("originCountry") == F.lit(origin_country)) & F.col("originAirport").isNotNull()
    ).select(F.col("originAirport").alias("node"))
    return bounded_reachability(starts, edges, max_legs).select(
        F.col("node").alias("airport"), F.col("hops").alias("min_legs")
    )


def airport_ranks_of(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    o, d = F.col("originAirport"), F.col("destinationAirport")
    edges = (
        flights.where(o.isNotNull() & d.isNotNull() & (o != d))
        .groupBy(o.alias("src"), d.alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return weighted_pagerank(edges, damping).select(F.col("node").alias("airport"), "rank")


def passenger_travel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of passengers who travel together, through shared booking events."""
    return travel_groups_of(Tables(spark, tables_dir).booking_lines)


def airport_reachability(
    spark: SparkSession, tables_dir: str, origin_country: str = "Netherlands", max_legs: int = 3
) -> DataFrame:
    """Airports reachable from the origin country's airports within a few legs."""
    return reachable_airports_of(Tables(spark, tables_dir).flights, origin_country, max_legs)


def airport_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport centrality (PageRank) over the route graph weighted by flights."""
    return airport_ranks_of(Tables(spark, tables_dir).flights)
