"""Outlier checks against a moving average, and alert message formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationwatch.functions.statistics import TIE_TOLERANCE

# Message format expected by alert topic consumers. Placeholders: key, average, value.
ALERT_FORMAT = "ALARM!! for key(%s): temperature moving avg is %s, temperature is %s"


def outside_relative_band(value: str, average: str, threshold: float) -> Column:
    """Check whether a value is above average * (1 + threshold) or below average * (1 - threshold).

    A negative average inverts the bounds, so every finite value is flagged. NaN is never flagged.
    """
    above = f"{value} > {average} * {1.0 + threshold}D + {TIE_TOLERANCE}D"
    below = f"{value} < {average} * {1.0 - threshold}D - {TIE_TOLERANCE}D"
    return F.expr(
        f"NOT isnan({value}) AND NOT isnan({average}) AND ({above} OR {below})"
    )


def outside_absolute_band(value: str, average: str, threshold: float) -> Column:
    """Check whether |value - average| exceeds threshold * |average|. Also works for negative averages."""
    deviation = f"abs({value} - {average})"
    max_deviation = f"{float(threshold)}D * abs({average}) + {TIE_TOLERANCE}D"
    return F.expr(f"NOT isnan({deviation}) AND {deviation} > {max_deviation}")


BANDS = {"relative": outside_relative_band, "absolute": outside_absolute_band}


def alert_text(key: str, average: str, value: str) -> Column:
    """Format the alert message for an outlier. Numbers round-trip without loss of precision."""
    prefix, *fragments = ALERT_FORMAT.split("%s")
    parts = [F.lit(prefix)]
    for column, fragment in zip((key, average, value), fragments):
        parts += [F.col(column).cast("string"), F.lit(fragment)]
    return F.concat(*parts)
