"""Detect benchmark contamination in training documents using spaced-seed hashing.

A spaced seed hashes only the tokens at the 1 positions of a fixed mask, so a substitution at a 0 position
does not change it. Documents are joined to benchmark items on their seeds, and each hit is verified by
comparing the surrounding tokens. Tokens are lowercased alphanumeric runs, so matching ignores case,
punctuation and whitespace.

A corpus has several seeds per word, far too many to shuffle. They are prefiltered with a Bloom filter of
the benchmark's seeds, which stays small enough to broadcast regardless of benchmark size.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.tuning import with_pushdown_barrier
from stationwatch.llm.tables import get_broadcast_row_limit, exclude_documents
from stationwatch.operators.skew import salted_lookup_join

_TOKEN = r"[\p{L}\p{N}\p{M}]+"
# A seed with its context counts as this many narrow rows against the broadcast limit.
_CONTEXT_ROWS = 8
_BLOCK_WORDS = 8


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: `window` consecutive tokens with at most `substitutions` mismatches.

    The masks must be lossless: for any substitution positions, at least one mask must fit in the window
    with all of its 1 positions on unchanged tokens.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(positions.isdisjoint(mismatches) for positions in placements):
                raise ValueError(
                    f"no mask finds a window with substitutions at {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def shortest(self) -> int:
        """The minimum number of tokens needed to produce a seed."""
        return min(offsets[-1] for offsets in self.offsets) + 1

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return every document window that matches a benchmark item: doc_id, start, item_id, substitutions.

    `benchmark` has columns item_id and text. `start` is a zero-based token offset. If a window matches
    several items, the one with the fewest substitutions is reported, with ties broken by lowest item_id.

    An item shorter than the window must match exactly and in full. Items shorter than every mask are too
    common to be meaningful and never match, nor do null or empty texts on either side. Texts are never
    truncated, duplicate rows count once, and null ids are passed through.
    """
    item_seeds = _with_context(
        _generate_seeds(_tokenise(benchmark, "item_id", seeds), seeds), seeds
    )
    # Items often share instructions, so deduplicate passages to compare each one only once.
    width = F.least("length", F.lit(seeds.window)).alias("width")
    passages = item_seeds.groupBy("seed", F.col("context").alias("item_context"), width)
    passages, passage_count = scratch.materialize_counted(
        passages.agg(F.min("item_id").alias("item_id"))
    )

    candidates = _apply_bloom_filter(
        _generate_seeds(_tokenise(docs, "doc_id", seeds), seeds),
        passages,
        passage_count,
    )
    hits = _with_context(candidates, seeds).select("doc_id", "place", "seed", "context")
    if passage_count * _CONTEXT_ROWS <= get_broadcast_row_limit(docs.sparkSession):
        return _verify_hits(hits.join(F.broadcast(passages), "seed"), seeds)
    return _verify_hits(
        salted_lookup_join(scratch.materialize(hits), passages, ["seed"]), seeds
    )


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per row of `docs`: doc_id, contaminated, overlaps, item_id, substitutions.

    `overlaps` is the number of windows `find_overlaps` returns for the doc_id. The last two columns
    describe the closest match and are null for clean documents. An empty benchmark marks every document
    as clean, and empty `docs` gives an empty result.
    """
    overlaps = find_overlaps(docs, benchmark, seeds).groupBy(
        F.col("doc_id").alias("found_in")
    )
    overlaps = overlaps.agg(
        F.expr("count(*) AS windows"),
        F.expr("min(struct(substitutions, item_id)) AS closest"),
    )
    return (
        docs.select("doc_id")
        .join(overlaps, F.expr("doc_id <=> found_in"), "left")
        .selectExpr(
            "doc_id",
            "windows IS NOT NULL AS contaminated",
            "coalesce(windows, 0) AS overlaps",
            "closest.item_id",
            "closest.substitutions",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap the benchmark or have a null doc_id, preserving all columns."""
    return exclude_documents(
        docs, find_overlaps(docs, benchmark, seeds).select("doc_id").distinct()
    )


def _tokenise(texts: DataFrame, id_column: str, seeds: SpacedSeeds) -> DataFrame:
    """Return each text's token hashes, null-padded at both ends to fit any context, and their unpadded `length`."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN), 0)
    left_pad, right_pad = (
        F.array_repeat(F.lit(None).cast("long"), size)
        for size in (seeds.reach, seeds.window)
    )
    tokens = F.concat(
        left_pad, F.transform(words, lambda word: F.xxhash64(word)), right_pad
    )
    padded = texts.select(id_column, with_pushdown_barrier(tokens).alias("tokens"))
    return padded.withColumn("length", F.size("tokens") - seeds.reach - seeds.window)


def _generate_seeds(tokenised: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode each text into one row per token position (`place`) and mask, with its `seed` hash."""
    positions = f"explode(IF(length >= {seeds.shortest}, sequence(0, length - {seeds.shortest}), NULL))"
    hashes = [
        F.xxhash64(
            F.lit(mask_idx),
            *[
                F.get("tokens", F.col("place") + (seeds.reach + offset))
                for offset in offsets
            ],
        )
        for mask_idx, offsets in enumerate(seeds.offsets)
    ]
    return tokenised.withColumn("place", F.expr(positions)).withColumn(
        "seed", F.explode(F.array(*hashes))
    )


def _apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, seed_count: int
) -> DataFrame:
    """Keep rows whose seed is in `build_df`, plus a few false positives. Each seed sets three bits of one word."""
    num_blocks = (
        min(seed_count // _BLOCK_WORDS, get_broadcast_row_limit(probe_df.sparkSession))
        or 1
    )
    block = f"pmod(shiftright(seed, 24), {num_blocks})"
    word = f"pmod(shiftright(seed, 18), {_BLOCK_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    words = ", ".join(
        f"bit_or(IF({word} = {i}, {bitmask}, 0))" for i in range(_BLOCK_WORDS)
    )
    bloom_filter = build_df.groupBy(F.expr(f"{block} AS block")).agg(
        F.expr(f"array({words}) AS words")
    )
    might_contain = F.expr(
        f"{block} = block AND (~get(words, int({word})) & ({bitmask})) = 0"
    )
    return probe_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _with_context(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Replace `tokens` with `context`, the slice covering every window that can contain the seed."""
    context = F.slice("tokens", F.col("place") + 1, seeds.reach + seeds.window)
    return df.withColumn("context", with_pushdown_barrier(context)).drop("tokens")


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Filter the windows around each hit by mismatch count, which is null if a window overruns either text."""
    compared = hits.withColumn(
        "differs", F.expr("zip_with(context, item_context, (a, b) -> int(a != b))")
    )
    windows = compared.withColumn(
        "shift", F.expr(f"explode(sequence(0, {seeds.reach}))")
    )
    mismatch_count = F.expr(
        "aggregate(slice(differs, shift + 1, width), 0, (total, change) -> total + change)"
    )
    within_tolerance = (
        f"substitutions <= IF(width = {seeds.window}, {seeds.substitutions}, 0)"
    )
    return (
        windows.withColumn("substitutions", with_pushdown_barrier(mismatch_count))
        .filter(within_tolerance)
        .groupBy("doc_id", F.expr(f"place + shift - {seeds.reach} AS start"))
        .agg(F.expr("min(struct(substitutions, item_id)) AS closest"))
        .select("doc_id", "start", "closest.item_id", "closest.substitutions")
    )
