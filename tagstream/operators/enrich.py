"""Producer-side enrichment: assign posts to batches and add timestamps and engagement metrics."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import ColumnOrName, as_column, typed_literal, int_div
from tagstream.functions.times import epoch_label, epoch_micros, iso_label

# Default size, growth factor and maximum size of send batches.
BATCH_SIZE = 1000
BATCH_GROWTH_FACTOR = 1.5
MAX_BATCH_SIZE = 50_000
# Time between batch size increases in a time-based schedule.
GROWTH_INTERVAL = timedelta(seconds=30)

# Moduli for the batch position added to likes and retweets, and the viral score divisor.
LIKES_MODULUS = 100
RETWEETS_MODULUS = 50
VIRAL_SCALE = 1000


@dataclass(frozen=True)
class Clock:
    """Deterministic clock that gives the ``n``-th batch sent the timestamp ``start + n * step``."""

    start: datetime
    step: timedelta = timedelta(seconds=1.25)

    def stamp(self, batch_no: ColumnOrName = "batch_no") -> Column:
        """Return the timestamp of a batch."""
        step_us = self.step // timedelta(microseconds=1)
        return F.timestamp_micros(
            as_column(batch_no) * step_us + epoch_micros(self.start)
        )


@dataclass(frozen=True)
class Batching:
    """The ``sizes`` of consecutive send batches. The last size repeats indefinitely."""

    sizes: Sequence[int] = (BATCH_SIZE,)

    def __post_init__(self) -> None:
        if min(self.sizes, default=0) < 1:
            raise ValueError("a batch holds at least one post")

    @classmethod
    def growing(
        cls,
        initial_size: int = BATCH_SIZE,
        growth: float = BATCH_GROWTH_FACTOR,
        max_size: int = MAX_BATCH_SIZE,
    ) -> Self:
        """Build a schedule that multiplies sizes by ``growth``, rounded down, up to ``max_size``."""
        sizes = [initial_size]
        while (next_size := min(int(sizes[-1] * growth), max_size)) > sizes[-1]:
            sizes.append(next_size)
        return cls(tuple(sizes))

    def paced(self, clock: Clock, interval: timedelta = GROWTH_INTERVAL) -> Self:
        """Return a schedule that uses each size for ``interval`` instead of for one batch."""
        n_batches = math.ceil((len(self.sizes) - 1) * interval / clock.step)
        ramp_up = (
            self.sizes[batch_no * clock.step // interval]
            for batch_no in range(n_batches)
        )
        return type(self)((*ramp_up, self.sizes[-1]))

    def start(self, batch_no: int) -> int:
        """Return a batch's start offset, which is the number of posts before it."""
        repeats = max(batch_no - len(self.sizes), 0)
        return sum(self.sizes[:batch_no]) + repeats * self.sizes[-1]

    def count(self, n_posts: int) -> int:
        """Return the number of batches needed to send ``n_posts`` posts."""
        return bisect_left(range(n_posts), n_posts, key=self.start)

    def start_of(self, batch_no: Column) -> Column:
        """Compute :meth:`start` for a column of batch numbers."""
        clamped = F.least(batch_no, F.lit(len(self.sizes)))
        offsets = typed_literal([0, *accumulate(self.sizes)], "array<long>")
        return (
            F.get(offsets, clamped.cast("int")) + (batch_no - clamped) * self.sizes[-1]
        )


def with_batch_position(
    posts: DataFrame, index_col: str = "index", batching: Batching = Batching()
) -> DataFrame:
    """Add zero-based ``batch_no`` and ``pos`` from the consecutive, zero-based ``index_col``.

    Both are computed arithmetically, so no shuffle is needed.
    """
    row_index = F.col(index_col).cast("long")
    n_ramp_up = len(batching.sizes) - 1
    tail_index = row_index - batching.start(n_ramp_up)
    batch_no = F.when(
        tail_index >= 0, int_div(tail_index, batching.sizes[-1]) + n_ramp_up
    )
    pos = F.when(tail_index >= 0, tail_index % batching.sizes[-1])
    for i in reversed(range(n_ramp_up)):
        at_or_after_start = row_index >= batching.start(i)
        batch_no = batch_no.when(at_or_after_start, i)
        pos = pos.when(at_or_after_start, row_index - batching.start(i))
    return posts.withColumns({"batch_no": batch_no, "pos": pos.cast("int")})


def with_batch_metadata(
    posts: DataFrame, batch_time: ColumnOrName, pos: str = "pos"
) -> DataFrame:
    """Add the batch's ``streaming_timestamp`` and the record's ``batch_id``."""
    return posts.withColumns(
        {
            "streaming_timestamp": iso_label(batch_time),
            "batch_id": F.concat(
                epoch_label(batch_time), F.lit("-"), F.col(pos).cast("string")
            ),
        }
    )


def with_engagement_totals(posts: DataFrame, pos: str = "pos") -> DataFrame:
    """Add ``total_likes`` and ``total_retweets`` as 64-bit integers to avoid overflow."""
    return posts.withColumns(
        {
            "total_likes": F.col("likes").cast("long") + F.col(pos) % LIKES_MODULUS,
            "total_retweets": F.col("retweets").cast("long")
            + F.col(pos) % RETWEETS_MODULUS,
        }
    )


def viral_score(posts: DataFrame) -> DataFrame:
    """Add ``viral_score``, the sum of total likes and total retweets in thousands."""
    engagement = F.col("total_likes").cast("long") + F.col("total_retweets")
    return posts.withColumn("viral_score", engagement / VIRAL_SCALE)


def enrich(
    posts: DataFrame, clock: Clock, batching: Batching = Batching()
) -> DataFrame:
    """Convert posts numbered by ``index`` into twelve-field messages with their batch positions."""
    batched = with_batch_metadata(
        with_batch_position(posts, batching=batching), clock.stamp()
    )
    return viral_score(with_engagement_totals(batched))
