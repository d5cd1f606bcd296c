"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix sources.

Each stage takes the output of the previous stage and reads any other table from `sf_dir`. The first
four only filter rows and preserve the input schema. Null text is treated as empty, a null source is
treated as its own source, and rows without a doc_id are dropped. Exact deduplication keeps one of each
set of duplicate rows. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationwatch import scratch
from stationwatch.llm import (
    decontamination,
    exact_dedup,
    mixing,
    near_dedup,
    plans,
    quality,
)
from stationwatch.llm.batches import configure_arrow_batch_size

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model on the labels and drop documents it classifies as junk or toxic."""
    configure_arrow_batch_size(spark)
    model = plans.train_quality_model(docs, plans.read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model, plans.CLEAN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    configure_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    configure_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text chunks, which form its blocks when ordered by slot and position."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.with_text(
        mixing.build_mix_schedule(sizes, plans.compute_mix_targets(sizes)), docs
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each as Parquet in the shared folder."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
