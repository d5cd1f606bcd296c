"""Consumer lag and delivery metrics for the message log, derived from committed offsets.

A subscription is a (consumer, topic, partition) combination. To avoid range joins, commits and messages
are unioned and sorted by offset, so that running totals resolve all commits in one pass.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.clock import slot_end, slot_number
from stationwatch.operators.ordering import OrderedRows
from stationwatch.operators.skew import HotKeys, salted_lookup_join
from stationwatch.session import shuffled, task_rows
from stationwatch.settings import SLOT

_PARTITION_KEY = ["topic", "msg_partition"]
_SUBSCRIPTION_KEY = ["consumer", *_PARTITION_KEY]
_BLOCK_KEY = [*_SUBSCRIPTION_KEY, "block"]
# Blocks are hash-partitioned, so keep them small enough that each task gets many and the load is even.
_BLOCKS_PER_TASK = 32
_MINUTE = timedelta(minutes=1)
_MIN_OFFSET_SENTINEL = -(2**63)


def compute_consumer_lag(
    offsets: DataFrame, messages: DataFrame, slot: timedelta = SLOT
) -> DataFrame:
    """Compute each subscription's lag at the end of every time slot with a commit or a new message.

    lag_offsets is the distance from the committed offset to the partition's end offset. lag_messages counts
    the messages in that range, ignoring offset gaps, and lag_seconds is the age of the first of them.
    """
    positions = scratch.materialize(
        _compute_offset_positions(_filter_valid_commits(offsets), messages, slot)
    )
    bounds = ("start", "end_offset")
    lookup_offsets = (
        positions.select(
            *_PARTITION_KEY, F.explode(F.array(*bounds)).alias("msg_offset")
        )
        .dropna()
        .distinct()
    )
    backlog = scratch.materialize(_compute_backlog(lookup_offsets, messages))
    for bound in bounds:
        bound_backlog = backlog.selectExpr(
            *_PARTITION_KEY, f"msg_offset AS {bound}", f"onwards AS from_{bound}"
        )
        positions = positions.join(bound_backlog, [*_PARTITION_KEY, bound], "left")

    pending_count = "greatest(from_start.messages - from_end_offset.messages, 0)"
    age_seconds = (
        "(unix_micros(slot_end) - unix_micros(from_start.first_arrival)) / 1e6"
    )
    return positions.withColumn("slot_end", slot_end("slot", slot)).selectExpr(
        *_SUBSCRIPTION_KEY,
        "slot_end",
        "committed_offset",
        "end_offset",
        "IF(end_offset < committed_offset, 0, end_offset - committed_offset) AS lag_offsets",
        f"{pending_count} AS lag_messages",
        f"IF({pending_count} > 0, {age_seconds}, 0D) AS lag_seconds",
    )


def build_delivery_report(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Report pending and redelivered message counts and delays per consumer, topic and arrival minute.

    A commit covers the messages from the previous commit's offset up to its own. A message's delay is
    the time from its arrival to the first commit that covers it. Percentiles are exact.
    """
    group_key = ["consumer", "topic", "minute"]
    delay = F.expr("unix_micros(covered_at) - unix_micros(arrived_at) AS delay")
    delay_counts = scratch.materialize(
        _compute_commit_coverage(_filter_valid_commits(offsets), messages)
        .groupBy(
            "consumer",
            "topic",
            slot_number("arrived_at", _MINUTE).alias("minute"),
            delay,
        )
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(coverings > 1) AS repeated"),
        )
    )
    totals = delay_counts.groupBy(*group_key).agg(
        F.expr("sum(messages) AS message_count"),
        F.expr("sum(IF(delay IS NULL, messages, 0)) AS pending_count"),
        F.expr("sum(repeated) AS repeated_count"),
    )
    by_delay = OrderedRows.of(delay_counts, group_key, [F.asc_nulls_last("delay")])
    cumulative = by_delay.with_earlier(quicker=("sum", "messages")).rows()
    reaches_percentile = "100 * (coalesce(quicker, 0) + messages) >= {} * (message_count - pending_count)"
    percentiles = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
    percentile_exprs = [
        F.expr(
            f"min(IF({reaches_percentile.format(percent)}, delay, NULL)) / 1e6 AS {name}"
        )
        for name, percent in percentiles.items()
    ]
    count_columns = totals.columns[len(group_key) :]
    report = (
        HotKeys.find(delay_counts, group_key)
        .join(cumulative, totals)
        .groupBy(*totals.columns)
        .agg(*percentile_exprs)
    )
    minute_start = slot_end("minute - 1", _MINUTE).alias("minute_start")
    return report.select(
        "consumer", "topic", minute_start, *count_columns, *percentiles
    )


def _filter_valid_commits(offsets: DataFrame) -> DataFrame:
    """Drop commits with no consumer or timestamp. Duplicates are harmless, as they don't advance the offset."""
    return offsets.filter("consumer IS NOT NULL AND committed_at IS NOT NULL")


def _compute_offset_positions(
    commits: DataFrame, messages: DataFrame, slot: timedelta
) -> DataFrame:
    """Compute committed_offset, end_offset and the backlog `start` per subscription and active slot."""
    latest_commits = commits.groupBy(
        *_SUBSCRIPTION_KEY, slot_number("committed_at", slot).alias("slot")
    ).agg(F.expr("max(struct(committed_at, commit_id, msg_offset)) AS commit"))
    end_offsets = messages.groupBy(
        *_PARTITION_KEY, slot_number("arrived_at", slot).alias("slot")
    ).agg(F.expr("max(msg_offset) + 1 AS end"))
    subscription_ends = end_offsets.join(
        commits.select(*_SUBSCRIPTION_KEY).distinct(), _PARTITION_KEY
    )
    updates = latest_commits.unionByName(
        subscription_ends, allowMissingColumns=True
    ).groupBy(*_SUBSCRIPTION_KEY, "slot")
    updates = scratch.materialize(
        updates.agg(F.expr("max(commit) AS commit"), F.expr("max(end) AS end"))
    )
    by_slot = OrderedRows.of(updates, _SUBSCRIPTION_KEY, ["slot"])
    with_previous = by_slot.with_earlier(
        last_commit=("max", "commit"), last_end=("max", "end")
    ).rows()
    return with_previous.selectExpr(
        *_SUBSCRIPTION_KEY,
        "slot",
        "greatest(commit, last_commit).msg_offset AS committed_offset",
        "greatest(end, last_end) AS end_offset",
        f"coalesce(committed_offset, {_MIN_OFFSET_SENTINEL}L) AS start",
    )


def _compute_backlog(lookup_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `onwards` to each offset: the count of messages at or after it, and the first one's arrival time."""
    combined = messages.select(*lookup_offsets.columns, "arrived_at").unionByName(
        lookup_offsets, allowMissingColumns=True
    )
    by_offset_desc = OrderedRows.of(
        combined,
        _PARTITION_KEY,
        [F.desc("msg_offset"), F.desc_nulls_last("arrived_at")],
    )
    cumulative = by_offset_desc.with_earlier(
        messages=("sum", "bigint(arrived_at IS NOT NULL)"),
        first=(
            "min",
            "IF(arrived_at IS NOT NULL, struct(msg_offset, arrived_at), NULL)",
        ),
    )
    backlog_expr = "struct(coalesce(messages, 0) AS messages, first.arrived_at AS first_arrival) AS onwards"
    return (
        cumulative.rows()
        .filter("arrived_at IS NULL")
        .selectExpr(*lookup_offsets.columns, backlog_expr)
    )


def _compute_commit_coverage(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per message and subscription, with its commit count (`coverings`) and first commit time.

    The first commit to cover a message is the earliest one with a greater offset. Offsets are bucketed
    into blocks, each of which is seeded with the totals of all higher blocks and scanned independently.
    """
    ordered_commits = OrderedRows.of(
        commits, _SUBSCRIPTION_KEY, ["committed_at", "commit_id"]
    )
    ordered_commits = ordered_commits.with_earlier(
        previous=("max", "struct(committed_at, commit_id, msg_offset)")
    ).rows()
    boundaries = ordered_commits.filter(
        "previous IS NULL OR previous.msg_offset < msg_offset"
    ).selectExpr(
        *_SUBSCRIPTION_KEY,
        """inline(array(struct(msg_offset, committed_at, 1 AS change),
                        struct(previous.msg_offset, timestamp(NULL) AS committed_at, -1 AS change)))""",
    )
    block_bits = (task_rows(messages.sparkSession) // _BLOCKS_PER_TASK).bit_length()
    block = F.shiftright("msg_offset", block_bits).alias("block")
    boundaries = scratch.materialize(
        boundaries.filter("msg_offset IS NOT NULL").select("*", block)
    )
    subscriptions = scratch.materialize(
        boundaries.select(*_SUBSCRIPTION_KEY).distinct()
    )
    arrivals = messages.select(*_PARTITION_KEY, "msg_offset", "arrived_at", block)
    block_sizes = arrivals.groupBy(*_PARTITION_KEY, "block").agg(
        F.expr("count(*) AS size")
    )
    block_starts = scratch.materialize(
        _compute_block_starts(
            block_sizes.join(subscriptions, _PARTITION_KEY), boundaries
        )
    )

    subscribed_messages = salted_lookup_join(arrivals, subscriptions, _PARTITION_KEY)
    changes = boundaries.unionByName(
        block_starts.drop("size"), allowMissingColumns=True
    )
    row_count = block_starts.selectExpr("coalesce(sum(size), 0)").first()[0]
    combined = shuffled(
        subscribed_messages.unionByName(changes, allowMissingColumns=True),
        _BLOCK_KEY,
        row_count,
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(
        F.desc_nulls_first("msg_offset"), "change"
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    coverage_columns = {
        "coverings": F.sum("change").over(preceding_window),
        "covered_at": F.min("committed_at").over(preceding_window),
    }
    return combined.withColumns(coverage_columns).filter("change IS NULL")


def _compute_block_starts(block_sizes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each non-empty block's row count and the aggregate of the commit boundaries in higher blocks."""
    blocks = block_sizes.unionByName(boundaries, allowMissingColumns=True).groupBy(
        *_BLOCK_KEY
    )
    totals, block_count = scratch.materialize_counted(
        blocks.agg(
            F.expr("sum(coalesce(size, 1)) AS size"),
            F.expr("sum(change) AS own_change"),
            F.expr("min(committed_at) AS own_commit"),
        )
    )
    by_block_desc = OrderedRows.of(
        totals, _SUBSCRIPTION_KEY, [F.desc("block")], block_count
    )
    cumulative = by_block_desc.with_earlier(
        change=("sum", "own_change"), committed_at=("min", "own_commit")
    )
    return cumulative.rows().selectExpr(
        *_BLOCK_KEY, "size", "coalesce(change, 0) AS change", "committed_at"
    )
