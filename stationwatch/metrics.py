"""Record count and throughput metrics for job runs and micro-batches."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_METRICS_SCHEMA = "job STRING, run STRING, records BIGINT, elapsed_seconds DOUBLE"


@dataclass(frozen=True)
class RunMetrics:
    """Metrics for one batch job run or one streaming micro-batch."""

    job: str
    run: str
    records: int
    elapsed_seconds: float

    def __str__(self) -> str:
        text = f"{self.job} {self.run}: {self.records} records in {self.elapsed_seconds:.2f} s"
        if self.elapsed_seconds:
            text += f" ({self.records / self.elapsed_seconds:.0f} per second)"
        return text


def build_throughput_table(
    spark: SparkSession, runs: Iterable[RunMetrics]
) -> DataFrame:
    """Return one row per run with records_per_second, which is null if the elapsed time is zero."""
    metrics_df = spark.createDataFrame(
        [astuple(run) for run in runs], RUN_METRICS_SCHEMA
    )
    return metrics_df.withColumn(
        "records_per_second", F.try_divide("records", "elapsed_seconds")
    )
