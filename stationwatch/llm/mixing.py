"""Mix sources to target weights using a low-discrepancy schedule.

Each source is shuffled, repeated as needed to reach its target, and split into blocks with a fixed word
count. Slot i of the mix is assigned to the source whose cumulative weight interval contains the i-th
van der Corput point. A source's k-th slot then receives its k-th block. This keeps the proportions
close to the targets in every contiguous range of slots, as well as in the mix as a whole.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.llm.tables import broadcast_if_small
from stationwatch.llm.words import SPACE_PATTERN, WORD_PATTERN, null_to_empty
from stationwatch.operators.ordering import OrderedRows

# Approximate rows per shard when ranking documents and slots, to avoid one window partition per source.
_SHARD_DOCUMENTS = 256
_SHARD_SLOTS = 4096
_MIN_CELLS = 4096


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return doc_id, source and size (word count), materialised for reuse by downstream steps.

    Null and blank texts have size 0, and a null source is treated as a regular source. Rows are
    deduplicated by doc_id, keeping the largest size. Rows with a null doc_id are dropped.
    """
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    doc_sizes = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "source", word_count.alias("size")
    )
    deduplicated = doc_sizes.groupBy("doc_id").agg(
        F.max(F.struct("size", "source")).alias("row")
    )
    return scratch.materialize(deduplicated.select("doc_id", "row.source", "row.size"))


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning `weight_cycle` round-robin in source code point order, nulls last."""
    sources = scratch.materialize(doc_sizes.select("source").distinct())
    indexed_sources = _with_prefix_sums(
        sources, [F.asc_nulls_last("source")], number="1L"
    )
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return indexed_sources.select(
        "source", weights[F.col("number") % len(weight_cycle)].alias("weight")
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_repeats: float
) -> DataFrame:
    """Allocate a word budget by weight, returning source, documents, source_size and target.

    The budget is `budget_ratio` times the total word count. Each target is capped at `max_repeats` times
    its source's size, and the excess is redistributed to the other sources until all are capped. A source
    without a positive weight gets a target of 0. If a source has several weights, the largest is used.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    sources = totals.join(weights, F.expr("source <=> weighed"), "left").select(
        *totals.columns,
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
    )
    sources = scratch.materialize(sources)
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    # Water-filling: sources reach their cap in order of `most / weight`. Treating any prefix as capped gives
    # a lower bound on the level (words per unit weight). The correct prefix attains it, so take the maximum.
    order_by = [F.col("most") / F.col("weight"), "source"]
    prefix_sums = _with_prefix_sums(
        sources.filter("weight > 0"), order_by, full_words="most", full_weight="weight"
    )
    candidate_levels = F.try_divide(
        budget_ratio * total_words - F.col("full_words"),
        total_weight - F.col("full_weight"),
    )
    words_per_weight = prefix_sums.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.select(
        *totals.columns,
        F.least("most", F.col("weight") * words_per_weight).alias("target"),
    )


def build_mix_schedule(
    doc_sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the mix as document chunks: slot, position, source, doc_id, epoch, start, words.

    A chunk is `words` words of a document from word offset `start`, placed at word offset `position` of
    the block in `slot`. All indices are zero-based. Each source contributes its target, rounded down, so
    only its last block can be partial; any later slots assigned to it stay unused. A source completes
    each epoch before starting the next. Long documents span blocks, and documents without words produce
    no chunks. The result is deterministic for the given rows and seed. Empty input returns no rows.
    """
    sources = targets.withColumn("quota", F.floor(F.round("target", 6))).filter(
        "quota > 0"
    )
    sources = sources.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    # `stretch`, the start of a source's cumulative weight interval, is never null and so doubles as its join key.
    sources, num_sources = scratch.materialize_counted(
        _with_prefix_sums(sources, ["source"], stretch="blocks")
    )

    chunks = _pieces(
        _shuffle_by_epoch(doc_sizes, broadcast_if_small(sources, num_sources), seed),
        block_words,
    )
    schedule = chunks.join(_slots(sources, num_sources), ["stretch", "block"])
    return schedule.select(
        "slot", "position", "source", "doc_id", "epoch", "start", "words"
    )


def count_sampled_words(
    doc_sizes: DataFrame, targets: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Count the words sampled per document, returning doc_id, size, source_size, target, taken and source."""
    sampled_counts = chunks.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    targets = broadcast_if_small(
        targets.withColumnRenamed("source", "aimed"), targets.count()
    )
    report = doc_sizes.join(targets, F.expr("source <=> aimed")).join(
        sampled_counts, "doc_id", "left"
    )
    return report.fillna({"taken": 0}).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def with_text(chunks: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a `text` column containing each chunk's words and their trailing whitespace.

    Each document is shuffled and tokenised once, regardless of its number of chunks. For duplicate
    doc_ids, the longest text is used.
    """
    chunks_by_doc = chunks.groupBy("doc_id").agg(
        F.collect_list(F.struct(*chunks.columns)).alias("pieces")
    )
    texts = docs.select("doc_id", null_to_empty("text")).join(chunks_by_doc, "doc_id")
    length_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc(F.length("text")), "text")
    )
    words = F.regexp_extract_all("text", F.lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0)
    tokenised = (
        texts.withColumn("place", length_rank)
        .filter("place = 1")
        .select("pieces", words.alias("all_words"))
    )
    chunk_text = F.array_join(
        F.slice("all_words", F.col("start") + 1, F.col("words")), ""
    )
    return tokenised.select(F.inline("pieces"), "all_words").select(
        *chunks.columns, chunk_text.alias("text")
    )


def _shuffle_by_epoch(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Repeat and reshuffle each source's documents per epoch, adding their cumulative word `offset`."""
    sources = sources.withColumnRenamed("source", "planned")
    epoch_docs = doc_sizes.filter("size > 0").join(
        sources, F.expr("source <=> planned")
    )
    epoch_docs = epoch_docs.withColumn(
        "epoch", F.expr("explode(sequence(0L, (quota - 1) div source_size))")
    )
    epoch_docs = epoch_docs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    num_shards_sql = f"(documents div {_SHARD_DOCUMENTS} + 1)"
    epoch_docs = epoch_docs.withColumn(
        "shard", F.expr(f"epoch * {num_shards_sql} + pmod(draw, {num_shards_sql})")
    )
    return _with_running_total(
        epoch_docs, ["draw", "doc_id"], F.col("size"), "offset"
    ).filter("offset < quota")


def _pieces(epoch_docs: DataFrame, block_words: int) -> DataFrame:
    """Split documents into chunks at block boundaries, truncating at the source's quota."""
    spans = epoch_docs.withColumn("end", F.expr("least(offset + size, quota)"))
    blocks = F.expr(
        f"explode(sequence(offset div {block_words}, (end - 1) div {block_words}))"
    )
    chunk_start = F.greatest("offset", F.col("block") * block_words)
    chunk_end = F.least("end", (F.col("block") + 1) * block_words)
    return spans.withColumn("block", blocks).withColumns(
        {
            "position": chunk_start % block_words,
            "start": chunk_start - F.col("offset"),
            "words": chunk_end - chunk_start,
        }
    )


def _slots(sources: DataFrame, num_sources: int) -> DataFrame:
    """Assign each slot to a source and rank it within that source, returning slot, stretch and block.

    The first 2^k van der Corput points are evenly spaced. Choosing 2^k to be at least the total block
    count therefore gives every source at least as many slots as it has blocks.
    """
    num_blocks = sources.agg(F.sum("blocks")).first()[0] or 1
    num_bits = max((num_blocks - 1).bit_length(), 1)
    bit_reverse_sql = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    point_sql = f"(CAST({bit_reverse_sql} AS DECIMAL(19, 0)) * {num_blocks}) div {1 << num_bits}"
    points = sources.sparkSession.range(1 << num_bits).selectExpr(
        "id AS slot", f"{point_sql} AS point"
    )

    # Bin the cumulative weights to turn the range join between points and sources into an equi-join.
    num_bins = max(num_sources, _MIN_CELLS)
    bin_width = num_blocks // num_bins + 1
    bins_sql = f"explode(sequence(stretch div {bin_width}, (stretch + blocks - 1) div {bin_width})) AS cell"
    source_bins = broadcast_if_small(
        sources.selectExpr("stretch", "blocks", bins_sql), num_sources + num_bins
    )
    assignments = points.withColumn("cell", F.expr(f"point div {bin_width}")).join(
        source_bins, "cell"
    )
    assignments = assignments.filter("point >= stretch AND point < stretch + blocks")
    assignments = assignments.selectExpr(
        "slot", "stretch", f"slot div {_SHARD_SLOTS} AS shard"
    )
    return _with_running_total(assignments, ["slot"], F.lit(1), "block").drop("shard")


def _with_running_total(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add an exclusive running total of `value` per source, ordered by `shard` and then `order_by`."""
    shard_keys = ["stretch", "shard"]
    shard_totals = scratch.materialize(
        df.groupBy(*shard_keys).agg(F.sum(value).alias("total"))
    )
    shard_offsets = (
        OrderedRows.of(shard_totals, ["stretch"], ["shard"])
        .with_earlier(carried=("sum", "total"))
        .rows()
    )
    offset_in_shard = (
        F.sum(value).over(Window.partitionBy(*shard_keys).orderBy(*order_by)) - value
    )
    joined = df.join(shard_offsets.select(*shard_keys, "carried"), shard_keys)
    return joined.withColumn(
        output_col, F.coalesce("carried", F.lit(0)) + offset_in_shard
    ).drop("carried")


def _with_prefix_sums(
    sources: DataFrame, order_by: Sequence[str | Column], **sum_exprs: str
) -> DataFrame:
    """Add exclusive prefix sums over all rows. Large source tables are summed in range partitions."""
    ordered = OrderedRows.of(
        sources.withColumn("whole", F.expr("explode(array(0))")), ["whole"], order_by
    )
    prefix_sums = ordered.with_earlier(
        **{name: ("sum", expr) for name, expr in sum_exprs.items()}
    )
    return prefix_sums.rows().drop("whole").fillna(0, list(sum_exprs))
