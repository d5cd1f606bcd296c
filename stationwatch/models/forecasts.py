"""Short-range forecasts. Each model trains on data before a cutoff and predicts from the cutoff onwards.

Features use no future data and are clamped to limit the influence of faulty sensors on the fit.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.clock import HOURS_PER_DAY, hour_start
from stationwatch.functions.statistics import clamp, measured
from stationwatch.models.linear import fit_logistic_regression, fit_linear_regression
from stationwatch.operators.windows import TimeBlocks

# In degrees per hour: the upper bound of a typical change, and the threshold for a suspected spike.
_TYPICAL_CHANGE = 4.0
_SPIKE_THRESHOLD = 8.0
_LAG_DAYS = (1, 2, 3)
_RAIN_HOURS = 3
_OVERCAST = 8


def forecast_next_hour_temperatures(
    temperatures: DataFrame, cutoff: datetime
) -> DataFrame:
    """Forecast the temperature for each reading that has a reading one hour earlier.

    The hourly change is regressed on the last two changes and on the change around the same time on
    previous days. If the latest temperature looks like a spike, the one before it is used as the base.
    """
    blocks = TimeBlocks("wsid", "hour_no", look_back=max(_LAG_DAYS) * HOURS_PER_DAY + 2)
    lagged = blocks.overlap(temperatures).withColumns(
        {
            f"ago_{hours}": _lag_by_hours("temperature", hours, blocks)
            for hours in (1, 2, 3)
        }
    )
    changes = lagged.filter("ago_1 IS NOT NULL").withColumn(
        "change", clamp("temperature - ago_1", _TYPICAL_CHANGE)
    )
    daily_lags = {
        f"day_{days}": F.avg("change").over(
            blocks.window().rangeBetween(
                -days * HOURS_PER_DAY - 1, -days * HOURS_PER_DAY + 1
            )
        )
        for days in _LAG_DAYS
    }
    features = {
        "last_change": clamp("ago_1 - ago_2", _TYPICAL_CHANGE),
        "change_before": clamp("ago_2 - ago_3", _TYPICAL_CHANGE),
        **{
            f"change_{day}": F.coalesce(day, *daily_lags, F.lit(0.0))
            for day in daily_lags
        },
    }
    dataset = scratch.materialize(
        blocks.trim(changes.withColumns(daily_lags))
        .withColumns({**features, "reading_time": hour_start("hour_no")})
        .select(
            "wsid",
            "reading_time",
            "temperature",
            "ago_1",
            "ago_2",
            "ago_3",
            "change",
            *features,
        )
    )
    predicted_change = fit_linear_regression(
        dataset.filter(F.col("reading_time") < cutoff), list(features), "change"
    )
    base_temperature = F.expr(
        f"IF(abs(ago_1 - ago_2) > {_SPIKE_THRESHOLD} AND abs(ago_1 - ago_3) > {_SPIKE_THRESHOLD}, ago_2, ago_1)"
    )
    return dataset.filter(F.col("reading_time") >= cutoff).select(
        "wsid",
        "reading_time",
        "temperature",
        F.col("ago_1").alias("previous_temperature"),
        (base_temperature + predicted_change).alias("predicted"),
    )


def forecast_rain_probabilities(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the probability of precipitation in the next three hours, where all three were measured.

    The features are recent rain, cloud cover, humidity, pressure, pressure tendency and wind.
    """
    blocks = TimeBlocks(
        "wsid", "hour_no", look_back=_RAIN_HOURS, look_ahead=_RAIN_HOURS
    )
    input_columns = (
        "temperature",
        "dewpoint",
        "pressure",
        "wind_speed",
        "sky_condition",
        "one_hour_precip",
    )
    hourly = series.select(
        "wsid",
        "hour_no",
        *[measured(name).cast("double").alias(name) for name in input_columns],
    )
    horizon_window = blocks.window().rangeBetween(1, _RAIN_HOURS)
    window_columns = {
        "hours_known": F.count("one_hour_precip").over(horizon_window),
        "rained": F.max("one_hour_precip").over(horizon_window) > 0,
        "precip_before": _lag_by_hours("one_hour_precip", 1, blocks),
        "sky_before": _lag_by_hours("sky_condition", 1, blocks),
        "pressure_before": _lag_by_hours("pressure", _RAIN_HOURS, blocks),
    }
    # Each feature is centred on a typical value, so missing values are imputed with that value.
    features = {
        "raining": clamp("double(one_hour_precip > 0)", 1),
        "was_raining": clamp("double(precip_before > 0)", 1),
        "clouds": clamp(f"sky_condition - {_OVERCAST / 2}", _OVERCAST / 2),
        "clouding": clamp("sky_condition - sky_before", _OVERCAST),
        "dryness": clamp("temperature - dewpoint - 4", 8),
        "pressure_level": clamp("pressure - 1013", 30),
        "pressure_tendency": clamp("pressure - pressure_before", 10),
        "wind": clamp("wind_speed - 4", 10),
    }
    time_columns = {
        "reading_time": hour_start("hour_no"),
        "known_at": hour_start(f"hour_no + {_RAIN_HOURS}"),
    }
    dataset = scratch.materialize(
        blocks.trim(blocks.overlap(hourly).withColumns(window_columns))
        .filter(F.col("hours_known") == _RAIN_HOURS)
        .withColumns(features | time_columns)
        .select("wsid", "rained", *time_columns, *features)
    )
    probability = fit_logistic_regression(
        dataset.filter(F.col("known_at") < cutoff), list(features), "rained"
    )
    forecast = dataset.filter(F.col("reading_time") >= cutoff)
    return forecast.select(
        "wsid", "reading_time", "rained", probability.alias("probability")
    )


def _lag_by_hours(column: str, hours: int, blocks: TimeBlocks) -> Column:
    """Return a column's value exactly `hours` hours earlier. Unlike lag, it is null if that hour is missing."""
    return F.max(column).over(blocks.window().rangeBetween(-hours, -hours))
