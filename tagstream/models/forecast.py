"""Daily post volume forecasts per tag."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import typed_literal
from tagstream.operators.trends import (
    DAYS_PER_WEEK,
    daily_post_counts,
    filter_dated_posts,
)

HALF_LIFE_DAYS = 10
# Daily volume is capped at this many standard deviations above the tag's median.
BURST_CAP_FACTOR = 3


def _compute_weekday_factors(daily_totals: DataFrame) -> tuple[list[float], float]:
    """Return the weekday seasonality factors and the total weight of all days.

    Each factor is the weekday's weighted mean volume over the overall mean, or 1 if it has no data.
    """
    by_weekday = daily_totals.groupBy(F.weekday("post_day")).agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("count"))
    )
    sums = {
        weekday: (weight, volume)
        for weekday, weight, volume in by_weekday.collect()
        if weight
    }
    total_weight, total_volume = map(sum, zip((0, 0), *sums.values()))
    factors = {
        weekday: volume / weight * total_weight / total_volume
        for weekday, (weight, volume) in sums.items()
    }
    return [factors.get(weekday, 1.0) for weekday in range(DAYS_PER_WEEK)], total_weight


def _estimate_levels(history: DataFrame) -> DataFrame:
    """Estimate each tag's ``level`` as its ``share``-weighted mean ``volume``, with bursts capped.

    Zero-volume days have no row, so the weighted median is found by accumulating weights in
    descending order of volume.
    """
    cumulative_share = F.sum("share").over(
        Window.partitionBy("hashtag").orderBy(F.desc("volume"))
    )
    median_candidate = F.when(F.col("share_above") >= 0.5, F.col("volume"))
    median = F.zeroifnull(F.max(median_candidate).over(Window.partitionBy("hashtag")))
    return (
        history.withColumn("share_above", cumulative_share)
        .withColumn("ceiling", median + BURST_CAP_FACTOR * F.sqrt(median + 1))
        .groupBy("hashtag")
        .agg(F.sum(F.least("volume", "ceiling") * F.col("share")).alias("level"))
    )


def forecast_volumes(
    posts: DataFrame, tags: DataFrame, start: date, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return ``(hashtag, post_day, forecast)`` for ``tags`` over ``horizon`` days from ``start``.

    Uses every day before ``start`` that has posts, with exponentially decaying weights. The
    expected volume is the tag's level times the weekday factor. The forecast is the median of a
    Poisson distribution with that mean, since the median minimises absolute error.
    """
    posts = filter_dated_posts(posts).filter(F.col("post_day") < start)
    decay_weight = F.pow(0.5, F.datediff(F.lit(start), "post_day") / HALF_LIFE_DAYS)
    daily_totals = posts.groupBy("post_day").count().withColumn("weight", decay_weight)
    factors, total_weight = _compute_weekday_factors(daily_totals)
    weekday_factor = F.get(
        typed_literal(factors, "array<double>"), F.weekday("post_day")
    )
    history = (
        daily_post_counts(posts)
        .join(tags, "hashtag", "left_semi")
        .withColumn("volume", F.col("n_posts") / weekday_factor)
        .withColumn("share", F.try_divide(decay_weight, F.lit(total_weight)))
    )
    forecast_dates = F.sequence(F.lit(start), F.lit(start + timedelta(horizon - 1)))
    mean = F.col("level") * weekday_factor
    poisson_median = F.greatest(
        F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)), F.lit(0)
    )
    return (
        tags.join(_estimate_levels(history), "hashtag", "left")
        .select("hashtag", "level", F.explode(forecast_dates).alias("post_day"))
        .select("hashtag", "post_day", poisson_median.cast("double").alias("forecast"))
    )
