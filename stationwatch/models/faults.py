"""Train a fault classifier and evaluate the alert rule using manually labelled temperature readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.bands import BANDS
from stationwatch.functions.clock import hour_start
from stationwatch.functions.statistics import (
    clamp,
    is_valid_measurement,
    measured,
    median_of_sorted,
)
from stationwatch.models.linear import fit_logistic_regression
from stationwatch.operators.windows import TimeBlocks

_SPIKE_WINDOW_HOURS = 3
_STUCK_WINDOW_HOURS = 6
# Air temperature is rarely this many degrees above the dewpoint, and never below it.
_VERY_DRY_THRESHOLD = 10


def compute_fault_scores(
    series: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return a fault score from 0 to 1, and the label if any, for each valid temperature from `cutoff` on.

    The model is trained only on labelled readings before the cutoff. The features target common faults:
    spikes, stuck sensors, and temperatures inconsistent with the dewpoint, e.g. from a wrong unit.
    """
    blocks = TimeBlocks(
        "wsid", "hour_no", look_back=_STUCK_WINDOW_HOURS, look_ahead=_STUCK_WINDOW_HOURS
    )
    readings = series.filter(is_valid_measurement("temperature")).select(
        "wsid",
        "hour_no",
        "temperature",
        (F.col("temperature") - measured("dewpoint")).alias("dryness"),
    )
    spike_window = blocks.window().rangeBetween(
        -_SPIKE_WINDOW_HOURS, _SPIKE_WINDOW_HOURS
    )
    stuck_window = blocks.window().rangeBetween(
        -_STUCK_WINDOW_HOURS, _STUCK_WINDOW_HOURS
    )
    window_columns = {
        "close_by": F.sort_array(F.collect_list("temperature").over(spike_window)),
        "around": F.collect_list("temperature").over(stuck_window),
    }
    differing_count_sql = "size(array_remove(around, temperature))"
    features = {
        "spike": clamp("log1p(abs(temperature - median))", 5),
        "repeats": clamp(f"1 - try_divide({differing_count_sql}, size(around) - 1)", 1),
        "below_dewpoint": clamp("IF(dryness < 0, dryness, 0)", 3),
        "too_dry": clamp(
            f"greatest(dryness - {_VERY_DRY_THRESHOLD}, 0)", _VERY_DRY_THRESHOLD
        ),
    }
    features_df = scratch.materialize(
        blocks.trim(blocks.overlap(readings).withColumns(window_columns))
        .withColumns(
            {
                "median": median_of_sorted("close_by"),
                "reading_time": hour_start("hour_no"),
            }
        )
        .withColumns(features)
        .select("wsid", "reading_time", "temperature", *features)
        .join(get_latest_verdicts(reviews), ["wsid", "reading_time"], "left")
    )
    training_df = features_df.filter(
        (F.col("reading_time") < cutoff) & F.isnotnull("label")
    )
    score = fit_logistic_regression(training_df, list(features), "label")
    scoring_df = features_df.filter(F.col("reading_time") >= cutoff)
    return scoring_df.select(
        "wsid", "reading_time", "temperature", "label", score.alias("fault_score")
    )


def evaluate_alert_accuracy(
    temperatures: DataFrame,
    reviews: DataFrame,
    window_hours: int,
    threshold_percents: Sequence[int],
) -> DataFrame:
    """Evaluate the moving-average alert on labelled readings for each band and threshold.

    Detection and false alarm rates are computed per class, so they stay valid even though faulty readings
    are reviewed more often.
    """
    blocks = TimeBlocks("wsid", "hour_no", look_back=window_hours - 1)
    moving_average = F.avg("temperature").over(
        blocks.window().rangeBetween(1 - window_hours, 0)
    )
    rule_results = [
        F.struct(
            F.lit(band).alias("band"),
            F.lit(percent).alias("threshold_pct"),
            is_outside("temperature", "average", percent / 100).alias("alerts"),
        )
        for band, is_outside in BANDS.items()
        for percent in threshold_percents
    ]
    return (
        blocks.trim(blocks.overlap(temperatures).withColumn("average", moving_average))
        .withColumn("reading_time", hour_start("hour_no"))
        .join(get_latest_verdicts(reviews), ["wsid", "reading_time"])
        .select("label", F.inline(F.array(*rule_results)))
        .groupBy("band", "threshold_pct")
        .agg(
            F.expr("count_if(label) AS faulty_count"),
            F.expr("count_if(NOT label) AS sound_count"),
            F.expr("avg(int(alerts)) FILTER (WHERE label) AS detection_rate"),
            F.expr("avg(int(alerts)) FILTER (WHERE NOT label) AS false_alarm_rate"),
        )
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each reviewed reading as `label`."""
    labelled_reviews = reviews.filter("faulty IS NOT NULL")
    return labelled_reviews.groupBy("wsid", "reading_time").agg(
        F.expr("max_by(faulty, review_id) AS label")
    )
