"""Prefix filtering to generate candidate pairs among highly similar sets (Xiao et al., 2008).

Each set is sorted by element frequency, rarest first. The overlap of two sets is bounded by the shorter of
their suffixes from the first common element, and a Jaccard similarity of t requires an overlap of
t / (1 + t) times the sum of their sizes. Variants of one text are therefore paired only if they share an
edit or both have few edits. No pair with a similarity of at least t is missed.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.llm.tables import Workspace
from stationwatch.operators.skew import SALT, HotKeys


def pairs_across(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return candidate pairs (a, b) with different labels from materialized sets (id, label, elements)."""

    def overlap_predicate(suffix_length: str, other_size: str) -> str:
        overlap_denominator = threshold.numerator + threshold.denominator
        return f"{suffix_length} * {overlap_denominator} >= {threshold.numerator} * (size + {other_size})"

    entries = sets.selectExpr(
        "id", "label", "bigint(size(elements)) AS size", "explode(elements) AS element"
    )
    hot_keys = HotKeys.find(entries, ["element"])
    with_counts = hot_keys.join(
        entries, entries.groupBy("element").count().filter("count > 1"), "left"
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy(F.desc("count"), "element"))
        .cast("long")
    )
    in_prefix = (
        f"count > 1 AND left * {threshold.denominator} >= {threshold.numerator} * size"
    )
    prefixes = workspace.table(
        with_counts.withColumn("left", suffix_length).filter(in_prefix).drop("count")
    )

    other_columns = [
        f"{name} AS other_{name}" for name in ("id", "label", "size", "left")
    ]
    index_prefixes = prefixes.filter(overlap_predicate("left", "size")).selectExpr(
        "element", *other_columns
    )
    # Filter sets with the same label and size as a group, before expanding to individual pairs.
    index_groups = index_prefixes.select(
        "element", "other_label", "other_size"
    ).distinct()
    probes = hot_keys.join(prefixes, index_groups).filter(
        "label != other_label AND other_size <= size"
    )
    replicated_probes = hot_keys.copy(
        probes.filter(overlap_predicate("left", "other_size"))
    )
    pairs = replicated_probes.join(
        hot_keys.deal(index_prefixes), [*index_groups.columns, SALT]
    )
    candidates = pairs.filter(overlap_predicate("other_left", "other_size"))
    return candidates.selectExpr(
        "least(id, other_id) AS a", "greatest(id, other_id) AS b"
    ).distinct()
