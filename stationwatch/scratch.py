"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationwatch.sources.filesystem import HadoopPath


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="stationwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root_dir)
    return root_dir


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the scratch root. It is removed when the application exits."""
    temp_dir = HadoopPath(
        spark, f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    temp_dir.make_temporary()
    return temp_dir.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with a reliable checkpoint, preserving its partitioning."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size
    statistics, which iterative joins need.
    """
    path = f"{create_temp_dir(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
