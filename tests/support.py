"""Helpers for building small test inputs and comparing results."""

import json
import math
import re
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagstream.schemas import TABLE_SCHEMAS

UTC = timezone.utc


def at(text):
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or a table name."""
    spark_schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def create_tagged_posts(spark, tag_lists):
    """Create posts with only ``seq``, ``id`` and ``hashtags`` populated."""
    posts = [
        {"seq": n, "id": str(n), "hashtags": tags} for n, tags in enumerate(tag_lists)
    ]
    return create_df(spark, posts, "posts")


def messages(
    spark, tag_lists, first_offset=0, partition=0, timestamp="2024-02-01T00:00:00"
):
    """Create topic messages with consecutive offsets and hashtag-only payloads."""
    rows = [
        (offset, partition, at(timestamp), json.dumps({"hashtags": tags}).encode())
        for offset, tags in enumerate(tag_lists, first_offset)
    ]
    return create_df(spark, rows, "topic_messages").coalesce(1)


def write_tables(data_dir, **tables):
    """Write all tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def stored(data_dir, name):
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_distinct_tags(post):
    return {tag for tag in post["hashtags"] or () if tag is not None}


def parse_created_date(post):
    """Return the date of ``created_at``, or None if it is missing or invalid."""
    text = post["created_at"] or ""
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        try:
            return datetime.fromisoformat(text).date()
        except ValueError:
            return None
    return None


def most_common(counts: Counter):
    """Return the keys sorted by descending count, breaking ties by code point."""
    return sorted(counts, key=lambda key: (-counts[key], key))


def _to_sorted_tuples(table):
    def to_utc(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    def sort_key(row):
        exact_values = [
            value for value in row if not isinstance(value, float) and value is not None
        ]
        return [
            (0, value) if isinstance(value, int) else (1, str(value))
            for value in exact_values
        ]

    columns = [map(to_utc, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=sort_key)


def rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples(df.toArrow())


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_matches_sql(df, data_dir, statement):
    expected_table = run_sql(data_dir, statement)
    assert df.columns == expected_table.column_names
    actual = rows(df)
    expected = _to_sorted_tuples(expected_table)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_task_shuffles(spark, log_dir, job):
    """Build and run ``job()``; return per-task shuffle counts from an event log in ``log_dir``."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job().write.format("noop").mode("overwrite").save()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return pd.DataFrame(
        {
            "rows_read": metrics["Shuffle Read Metrics"]["Total Records Read"],
            "rows_written": metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        }
        for metrics in task_metrics
    )


def delete_last_commit(consumer):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(consumer.checkpoint.removeprefix("file:"), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
