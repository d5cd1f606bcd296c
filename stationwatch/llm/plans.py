"""Predefined pipelines that run the corpus operators on a directory of Parquet tables.

The tables are documents (doc_id, text, source), pages (page_id, url, html), labels (doc_id, quality,
toxic) and benchmark (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.llm import (
    decontamination,
    exact_dedup,
    extraction,
    language_model,
    licenses,
    mixing,
    near_dedup,
    quality,
    unigram,
    url_filter,
    warc,
)
from stationwatch.llm.ordinal import OrdinalModel
from stationwatch.llm.subwords import Vocabulary
from stationwatch.llm.tables import Workspace
from stationwatch.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
JUNK, TOXIC, CLEAN = GRADES = range(3)
MIX_WEIGHT_CYCLE = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_MAX_REPEATS = 2

_HOLDOUT_PREDICATE = "coalesce(crc32(binary(string(doc_id))) % 7 = 2, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, stored as either a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Train a quality model on three grades: junk, well-written but toxic, and clean."""
    grade_expr = f"CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 THEN {CLEAN} - int(toxic != 0) END AS grade"
    return quality.fit_quality(
        docs, labels.selectExpr("doc_id", grade_expr), len(GRADES)
    )


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute each source's sampling target for the standard mix."""
    weights = mixing.assign_cyclic_weights(sizes, MIX_WEIGHT_CYCLE)
    return mixing.compute_source_targets(sizes, weights, MIX_VOLUME, MIX_MAX_REPEATS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest matching URL rule."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a few words changed."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_contamination(docs, benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all detected licences."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "size(matches) AS n_licenses",
        "array_join(sort_array(matches.license), ',') AS licenses",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's resolved capture."""
    archive_dir = scratch.create_temp_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_captures(warc.read_archives(spark, archive_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether its probability of being clean is at least 0.5."""
    docs = read_table(spark, data_dir, "documents")
    return quality.grade_documents(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels")), CLEAN
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and the unigram baseline.

    Both models are trained on all documents except a one-seventh holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.read()
    baseline = unigram.compute_unigram_scores(
        docs, docs.filter(f"NOT {_HOLDOUT_PREDICATE}")
    )
    with Workspace(spark, "subwords") as workspace:
        encoded = workspace.table(vocabulary.encode(docs))
        model = language_model.train(
            encoded.filter(f"NOT {_HOLDOUT_PREDICATE}"), vocabulary.end
        )
        scores = language_model.score(encoded, model).groupBy(
            F.col("doc_id").alias("scored")
        )
        scores = scores.agg(
            F.sum("score").alias("score"), F.sum("n_subwords").alias("n_subwords")
        )
        scores = scratch.materialize(scores)
    return baseline.join(scores, F.expr("doc_id <=> scored")).selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        *baseline.columns[1:],
        "score",
        "n_subwords",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for the standard mix."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_mix_targets(sizes)
    return mixing.count_sampled_words(
        sizes, targets, mixing.build_mix_schedule(sizes, targets)
    )
