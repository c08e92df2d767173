"""Reconstruct the per-tick history of the running report from stored records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import int_div, total
from tagstream.functions.times import next_tick
from tagstream.operators.balance import skew_aware_join
from tagstream.operators.metrics import with_running_total_by_tick
from tagstream.operators.ordered import top_k, with_rank
from tagstream.operators.tags import count_sort_order, explode_tags, tag_counts
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import stage, stage_with_count, stage_measured

_STEPS_PER_BLOCK = 32

# A band explodes to at most ``_BAND_SPELLS * _PERIOD_STEPS`` rows, so several fit in one task.
_PERIOD_STEPS = 64
_BAND_SPELLS = 1024
_ROWS_PER_TASK = 250_000


def _with_tick(received: DataFrame) -> DataFrame:
    return received.withColumn("tick", next_tick("received_at"))


def tick_status(received: DataFrame) -> DataFrame:
    """Count messages, new tags and cumulative distinct tags for each tick with messages."""
    records = _with_tick(received)
    message_counts = records.groupBy("tick").agg(F.count("*").alias("n_messages"))
    new_tags = (
        explode_tags(records, "tick")
        .groupBy("hashtag")
        .agg(F.min("tick").alias("tick"))
        .select("tick", F.lit(1).alias("n_new_tags"))
    )
    ticks = (
        message_counts.unionByName(new_tags, allowMissingColumns=True)
        .groupBy("tick")
        .agg(
            total("n_messages").alias("n_messages"),
            total("n_new_tags").alias("n_new_tags"),
        )
    )
    return with_running_total_by_tick(ticks, "n_tags", "n_new_tags").withColumn(
        "is_empty", F.col("n_tags") == 0
    )


def _top_tags_per_step(counts: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` tags per ``step``, ranked by their maximum count in that step."""
    max_counts = counts.groupBy("step", "hashtag").agg(F.max("count").alias("count"))
    return top_k(max_counts, ["step"], count_sort_order(), places)


def _running_top_tags(counts: DataFrame, n_steps: int, places: int) -> DataFrame:
    """Return the top ``places`` tags as of each step in ``0 .. n_steps - 1``.

    Counts are forward-filled only to the end of their block of steps. Later blocks are seeded
    with the running top tags of the preceding blocks, computed recursively at block level.
    """
    if n_steps > _STEPS_PER_BLOCK:
        blocks = _top_tags_per_step(
            counts.withColumn("step", int_div("step", _STEPS_PER_BLOCK)), places
        )
        running_top = _running_top_tags(blocks, -(-n_steps // _STEPS_PER_BLOCK), places)
        seed_counts = running_top.withColumn(
            "step", (F.col("step") + 1) * _STEPS_PER_BLOCK
        )
        counts = counts.unionByName(seed_counts.filter(F.col("step") < n_steps))
    block_end = (
        F.least(
            (int_div("step", _STEPS_PER_BLOCK) + 1) * _STEPS_PER_BLOCK, F.lit(n_steps)
        )
        - 1
    )
    return _top_tags_per_step(
        counts.withColumn("step", F.explode(F.sequence("step", block_end))), places
    )


def _index_ticks(received: DataFrame) -> tuple[DataFrame, int]:
    """Return a zero-based ``(tick, step)`` index of the ticks with messages, and its row count."""
    numbered = with_running_total_by_tick(
        _with_tick(received).select("tick").distinct(), "step", F.lit(1)
    )
    return stage_with_count(numbered.withColumn("step", F.col("step") - 1))


def _running_counts_by_tick(received: DataFrame) -> DataFrame:
    """Return each tag's running ``count`` at the ticks in which it occurs."""
    # After aggregation, even the hottest tag has only one row per tick.
    running_window = Window.partitionBy("hashtag").orderBy("tick")
    return tag_counts(_with_tick(received), "tick").withColumn(
        "count", F.sum("count").over(running_window)
    )


def tick_leaderboards(received: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` tags by running count for each tick with messages.

    Counts never decrease, so a tag can be in the top ``places`` only if, at its last update, it
    was in the top ``places`` of the tags updated in that tick. This leaves ``places`` candidates
    per tick and avoids a cross join of ticks and tags.
    """
    ticks, n_steps = _index_ticks(received)
    running_counts = _running_counts_by_tick(received)
    candidates = (
        top_k(running_counts, ["tick"], count_sort_order(), places)
        .join(ticks, "tick")
        .drop("tick")
    )
    return (
        _running_top_tags(stage(candidates), n_steps, places)
        .join(ticks, "step")
        .select("tick", "rank", "hashtag", "count")
    )


def _build_count_intervals(
    received: DataFrame, ticks: DataFrame, n_steps: int
) -> DataFrame:
    """Build the step intervals ``[since, until)`` during which a tag's ``count`` is constant.

    An interval has one row per ``period`` of steps that it touches. ``place`` is its sort position
    for all snapshots in that period, and consecutive positions are bucketed into a ``band``.
    """
    tag_window = Window.partitionBy("hashtag").orderBy("tick")
    last_step = F.least("until", F.lit(n_steps - 1))
    periods = F.sequence(
        int_div("since", _PERIOD_STEPS), int_div(last_step, _PERIOD_STEPS)
    )
    intervals = (
        _running_counts_by_tick(received)
        .join(ticks.withColumnRenamed("step", "since"), "tick")
        .withColumn("until", F.lead("since", default=n_steps).over(tag_window))
        .select(
            "hashtag", "count", "since", "until", F.explode(periods).alias("period")
        )
    )
    ranked = with_rank(intervals, ["period", *count_sort_order()], "place")
    return ranked.withColumn("band", int_div("place", _BAND_SPELLS).cast("int"))


def _explode_intervals(intervals: DataFrame, n_steps: int) -> DataFrame:
    """Explode each interval to one row per ``step`` in its period, up to and including ``until``.

    ``is_in`` flags intervals active in that step's snapshot, and ``was_in`` in the previous one.
    """
    period_start = F.col("period") * _PERIOD_STEPS
    last_step = F.least("until", period_start + _PERIOD_STEPS - 1, F.lit(n_steps - 1))
    exploded = intervals.withColumn(
        "step", F.explode(F.sequence(F.greatest("since", period_start), last_step))
    )
    return exploded.withColumns(
        {
            "is_in": F.col("step") < F.col("until"),
            "was_in": F.col("step") > F.col("since"),
        }
    )


def _band_rank_offsets(
    intervals: DataFrame, ticks: DataFrame, n_steps: int
) -> tuple[DataFrame, int]:
    """Return the rank offsets per band and step, and the total row count of all snapshots.

    An offset row holds the ``tick`` and the number of tags ranked ``ahead`` of the band. It is
    encoded as an empty interval, so it explodes to a single row that belongs to no snapshot.
    """
    preceding_bands = (
        Window.partitionBy("step")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bands = (
        _explode_intervals(intervals, n_steps)
        .groupBy("band", "step")
        .agg(F.count_if("is_in").alias("n"), F.count_if("was_in").alias("previous_n"))
        .withColumn("ahead", F.sum("n").over(preceding_bands))
        .withColumn("previous_ahead", F.sum("previous_n").over(preceding_bands))
    )
    bands, metrics = stage_measured(
        skew_aware_join(bands, ticks, "step"), n_rows=total("n")
    )
    rank_offsets = bands.withColumns(
        {
            "since": F.col("step"),
            "until": F.col("step"),
            "period": int_div("step", _PERIOD_STEPS),
        }
    )
    return rank_offsets.drop("step", "n", "previous_n"), metrics["n_rows"]


def _rank_changed() -> Column:
    return ~F.col("rank").eqNullSafe(F.col("previous_rank"))


def _interval_rank_changes(
    intervals: DataFrame, ticks: DataFrame, n_steps: int
) -> DataFrame:
    """Return one row per interval and tick where ``rank`` differs from ``previous_rank``.

    ``previous_rank`` is null when an interval starts, and ``rank`` is null when it has just ended.
    """
    rank_offsets, n_rows = _band_rank_offsets(intervals, ticks, n_steps)
    # Adaptive query execution would size partitions by the intervals, not by the exploded rows.
    n_partitions = max(
        get_shuffle_partitions(intervals.sparkSession), -(-n_rows // _ROWS_PER_TASK)
    )
    bands = intervals.unionByName(
        rank_offsets, allowMissingColumns=True
    ).repartitionById(n_partitions, "band")
    band_window = Window.partitionBy("step", "band").orderBy(F.asc_nulls_first("place"))
    running_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_rank(offset_col: str, active_col: str) -> Column:
        increment = F.coalesce(offset_col, F.col(active_col).cast("long"))
        return F.when(F.col(active_col), F.sum(increment).over(running_window))

    ranked = _explode_intervals(bands, n_steps).select(
        F.first("tick").over(running_window).alias("tick"),
        compute_rank("ahead", "is_in").alias("rank"),
        "hashtag",
        "count",
        compute_rank("previous_ahead", "was_in").alias("previous_rank"),
    )
    return ranked.filter(_rank_changed())


def rank_changes(received: DataFrame) -> DataFrame:
    """Return, for each tick, the tags that are new or changed rank since the previous snapshot.

    A rising tag changes the rank of every tag it passes, so the output can reach ticks * tags
    rows. To avoid shuffling full snapshots, only constant-count intervals are shuffled. Tasks
    explode and rank them in bands of bounded size, regardless of the snapshot size.
    """
    ticks, n_steps = _index_ticks(received)
    changes = stage(
        _interval_rank_changes(
            _build_count_intervals(received, ticks, n_steps), ticks, n_steps
        )
    )
    has_ended = F.col("rank").isNull()
    has_new_count = has_ended | F.col("previous_rank").isNull()
    rank_only_changes = changes.filter(~has_new_count).withColumn(
        "previous_count", F.col("count")
    )
    # A count increase ends one interval and starts another, possibly in a different band.
    count_changes = (
        changes.filter(has_new_count)
        .groupBy("tick", "hashtag")
        .agg(
            F.max("rank").alias("rank"),
            F.max("count").alias("count"),
            F.max("previous_rank").alias("previous_rank"),
            total(F.when(has_ended, F.col("count"))).alias("previous_count"),
        )
    )
    return rank_only_changes.unionByName(count_changes.filter(_rank_changed()))
