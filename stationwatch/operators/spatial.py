"""Spatial anomaly detection and imputation using readings from neighbouring stations."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.clock import HOURS_PER_DAY, floor_div, hour_date, hour_start
from stationwatch.functions.statistics import TIE_TOLERANCE
from stationwatch.operators.geography import Neighbourhoods
from stationwatch.operators.graph import connected_components
from stationwatch.operators.ordering import OrderedRows
from stationwatch.operators.skew import HotKeys
from stationwatch.schemas import STATION_MONTH_KEY


def with_neighbour_median(
    temperatures: DataFrame, neighbourhoods: Neighbourhoods, min_neighbours: int
) -> DataFrame:
    """Add neighbour_count, neighbour_median and deviation from neighbours' readings in the same hour."""
    medians = neighbourhoods.medians(
        temperatures.selectExpr("wsid", "hour_no AS time", "temperature AS value")
    )
    return medians.filter(
        F.col("neighbour_count") >= max(min_neighbours, 1)
    ).selectExpr(
        "wsid",
        "time AS hour_no",
        "value AS temperature",
        "neighbour_count",
        "neighbour_median",
        "value - neighbour_median AS deviation",
    )


def find_neighbour_outliers(
    temperatures: DataFrame,
    neighbourhoods: Neighbourhoods,
    min_neighbours: int = 3,
    threshold: float = 5.0,
) -> DataFrame:
    """Return readings that deviate from the neighbour median by more than `threshold` degrees."""
    return (
        with_neighbour_median(temperatures, neighbourhoods, min_neighbours)
        .filter(F.abs("deviation") > threshold + TIE_TOLERANCE)
        .withColumn("reading_time", hour_start("hour_no"))
    )


def detect_level_shifts(
    temperatures: DataFrame,
    neighbourhoods: Neighbourhoods,
    min_neighbours: int = 2,
    min_segment_length: int = 48,
    threshold: float = 1.0,
) -> DataFrame:
    """Detect a level shift above `threshold` degrees in each station's deviation from its neighbours.

    Each candidate change point splits the deviations into two segments and is scored by the difference
    of their means, weighted by their lengths. The top-scoring split is selected, the earliest on ties.
    """
    deviations = scratch.materialize(
        with_neighbour_median(temperatures, neighbourhoods, min_neighbours).select(
            "wsid", "hour_no", "deviation"
        )
    )
    totals = deviations.groupBy("wsid").agg(
        F.expr("count(*) AS count_all"), F.expr("sum(deviation) AS sum_all")
    )
    running_totals = OrderedRows.of(deviations, ["wsid"], ["hour_no"]).with_earlier(
        count_before=("sum", "1L"), sum_before=("sum", "deviation")
    )
    hot_keys = HotKeys.find(deviations, ["wsid"])
    splits = scratch.materialize(
        hot_keys.join(running_totals.rows(), totals.hint("shuffle_hash"))
        .withColumn("count_after", F.expr("count_all - count_before"))
        .filter(
            f"count_before >= {min_segment_length} AND count_after >= {min_segment_length}"
        )
        .withColumn(
            "shift",
            F.expr("(sum_all - sum_before) / count_after - sum_before / count_before"),
        )
        .withColumn(
            "score", F.expr("abs(shift) * sqrt(count_before * count_after / count_all)")
        )
        .select("wsid", "hour_no", "count_before", "count_after", "shift", "score")
    )
    best_scores = splits.groupBy("wsid").agg(F.expr("max(score) AS best_score"))
    return (
        hot_keys.join(splits, best_scores.hint("shuffle_hash"))
        .filter(f"score >= best_score - {TIE_TOLERANCE}D")
        .groupBy("wsid")
        .agg(
            F.expr(
                "min(struct(hour_no, count_before, count_after, shift, score)) AS split"
            )
        )
        .select("wsid", hour_start("split.hour_no").alias("shifted_at"), "split.*")
        .filter(F.abs("shift") > threshold + TIE_TOLERANCE)
        .drop("hour_no")
    )


def find_frost_events(
    temperatures: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Group frost days into regional events, linking consecutive days and same-day neighbours.

    Events are connected components. To shrink the graph, a station's consecutive frost days are first
    collapsed into one spell. Each day, the spells in a clique are linked to a single representative
    spell, so two cliques share at most one edge per day.
    """
    frost_days = _find_frost_days(temperatures).withColumn(
        "time", F.expr("bigint(unix_date(day))")
    )
    frost_days = scratch.materialize(
        frost_days.join(neighbourhoods.hosts.select("wsid", "clique"), "wsid", "left")
    )
    days_with_clique = frost_days.filter("clique IS NOT NULL")
    representatives = days_with_clique.groupBy("clique", "time").agg(
        F.expr("min(spell) AS a")
    )
    intra_clique_edges = representatives.join(
        days_with_clique, ["clique", "time"]
    ).selectExpr("a", "spell AS b")
    inter_clique_edges = (
        neighbourhoods.touching_cliques(
            days_with_clique.withColumnRenamed("low", "value")
        )
        .join(representatives, ["clique", "time"])
        .join(
            representatives.selectExpr("clique AS near_clique", "time", "a AS b"),
            ["near_clique", "time"],
        )
        .select("a", "b")
    )
    components = connected_components(intra_clique_edges.union(inter_clique_edges))
    return (
        frost_days.join(components.withColumnRenamed("node", "spell"), "spell", "left")
        .groupBy(F.coalesce("component", "spell").alias("event"))
        .agg(
            F.expr("min(spell).start AS first_date"),
            F.expr("min(spell).wsid AS first_wsid"),
            F.expr("max(day) AS last_date"),
            F.expr("count(DISTINCT wsid) AS station_count"),
            F.expr("count(*) AS frost_days"),
            F.expr("min(low) AS low"),
        )
        .drop("event")
    )


def _find_frost_days(temperatures: DataFrame) -> DataFrame:
    """Return each station-day with a sub-zero reading, with its low and spell key (start date, station)."""
    frost_days = (
        temperatures.filter("temperature < 0")
        .groupBy(*STATION_MONTH_KEY, hour_date("hour_no").alias("day"))
        .agg(F.expr("min(temperature) AS low"))
        .drop("year", "month")
    )
    station_window = Window.partitionBy("wsid").orderBy("day")
    spell_start = F.expr("max(IF(datediff(day, frost_before) <=> 1, NULL, day))").over(
        station_window
    )
    return (
        frost_days.withColumn("frost_before", F.lag("day").over(station_window))
        .withColumn("spell", F.struct(spell_start.alias("start"), "wsid"))
        .drop("frost_before")
    )


def impute_daily_means(
    temperatures: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compute daily means, imputing missing ones breadth-first from the stations that reported.

    A station with no readings gets the mean of its neighbours that already have a value. Those are
    all in the previous frontier, or the station would have been imputed earlier, so each iteration
    only needs to propagate values from that frontier.
    """
    observed_means = scratch.materialize(
        temperatures.groupBy(
            *STATION_MONTH_KEY, floor_div("hour_no", HOURS_PER_DAY).alias("time")
        )
        .agg(F.expr("avg(temperature) AS value"))
        .selectExpr("wsid", "time", "value", "0 AS fill_round", "0L AS source_count")
    )
    frontiers = [observed_means]
    for fill_round in itertools.count(1):
        # Neighbours of the latest frontier are either in the last two frontiers or still have no value.
        sums = neighbourhoods.sums_for_others(
            frontiers[-1], excluded=reduce(DataFrame.unionByName, frontiers[-2:])
        )
        imputed_means = sums.selectExpr(
            "wsid",
            "time",
            "neighbour_sum / neighbour_count AS value",
            f"{fill_round} AS fill_round",
            "neighbour_count AS source_count",
        )
        frontier, imputed_count = scratch.materialize_counted(imputed_means)
        if not imputed_count:
            break
        frontiers.append(frontier)
    return reduce(DataFrame.unionByName, frontiers).selectExpr(
        "wsid",
        "date_from_unix_date(time) AS reading_date",
        "value AS mean",
        "fill_round",
        "source_count",
    )
