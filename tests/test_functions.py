from datetime import date, datetime

from pyspark.sql import functions as F

from tagstream.functions import text, times
from tests.odd_tables import INVALID_TIMESTAMPS
from tests.support import at, create_df, rows


def evaluate_expressions(spark, values, data_type, *expressions):
    """Load ``values`` into column ``x`` and return the expressions' results for each value."""
    df = create_df(spark, list(enumerate(values)), f"n int, x {data_type}")
    result_cols = [
        expression.alias(f"result{n}") for n, expression in enumerate(expressions)
    ]
    return [
        row[1] if len(row) == 2 else row[1:]
        for row in rows(df.select("n", *result_cols))
    ]


def test_parses_only_valid_iso_timestamps(spark):
    valid = [
        "2024-02-29T23:59:59",
        "1969-12-31T00:00:00.5",
        "2024-10-06T02:15:00.000001",
    ]
    parsed = evaluate_expressions(
        spark,
        valid + INVALID_TIMESTAMPS,
        "string",
        times.parse_time("x"),
        times.parse_day("x"),
    )
    assert parsed[:3] == [(at(ts), date.fromisoformat(ts[:10])) for ts in valid]
    assert set(parsed[3:]) == {(None, None)}


def test_timestamp_formatting_matches_python(spark):
    timestamps = [
        "2024-02-01T00:00:00",
        "2024-02-01T00:00:04.999999",
        "2024-02-01T00:00:58.750000",
    ]
    timestamps += [
        "2024-02-01T00:00:00.000010",
        "1969-12-31T23:59:59.250000",
        "2024-10-06T02:15:00",
    ]
    expressions = [
        formatter("x")
        for formatter in (times.iso_label, times.report_label, times.epoch_label)
    ]
    assert evaluate_expressions(
        spark, map(at, timestamps), "timestamp", *expressions
    ) == [
        (ts, f"{at(ts):%Y-%m-%d %H:%M:%S}", str(at(ts).timestamp()))
        for ts in timestamps
    ]


def test_timestamp_on_tick_boundary_is_due_at_next_tick(spark):
    cases = [
        ("2024-02-01T00:00:00", "2024-02-01T00:00:00", "2024-02-01T00:00:05"),
        ("2024-02-01T00:00:04.999999", "2024-02-01T00:00:00", "2024-02-01T00:00:05"),
        ("2024-02-01T00:00:58.75", "2024-02-01T00:00:55", "2024-02-01T00:01:00"),
        ("1969-12-31T23:59:59", "1969-12-31T23:59:55", "1970-01-01T00:00:00"),
    ]
    timestamps = [at(case[0]) for case in cases]
    ticks = evaluate_expressions(
        spark, timestamps, "timestamp", times.align_tick("x"), times.next_tick("x")
    )
    assert ticks == [
        (at(aligned_tick), at(next_tick)) for _, aligned_tick, next_tick in cases
    ]


def test_treats_naive_datetime_as_utc():
    assert times.epoch_micros(datetime(1970, 1, 1, 0, 0, 1, 5)) == 1_000_005


def test_post_ids_are_zero_padded_without_truncation(spark):
    assert evaluate_expressions(
        spark, [7, 10**6], "long", text.format_post_id("x")
    ) == ["000007", "1000000"]


def test_compose_text_appends_tags_in_order(spark):
    composed = text.compose_text(F.lit("Hello."), "x")
    assert evaluate_expressions(spark, [["b", "a"], []], "array<string>", composed) == [
        "Hello. #b #a",
        "Hello.",
    ]


def test_extract_words_excludes_hashtag_tokens(spark):
    texts = ["Café au\tlait. #no #not,this\n# c#d", None]
    words = evaluate_expressions(spark, texts, "string", text.extract_words("x"))
    assert words == [["café", "au", "lait", "c", "d"], []]
