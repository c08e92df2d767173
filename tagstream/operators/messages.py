"""Serialise and deserialise topic messages. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagstream.functions.payloads import decode_json, encode_json, payload_error
from tagstream.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA


def decode(
    messages: DataFrame,
    *keep_cols: str,
    schema: StructType = MESSAGE_SCHEMA,
    strict: bool = False
) -> DataFrame:
    """Return ``keep_cols`` and the fields parsed from ``value``, all null if it is malformed."""
    decoded = messages.select(
        *keep_cols, decode_json("value", schema, strict).alias("record")
    )
    return decoded.select(*keep_cols, "record.*")


def encode(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the twelve message fields serialised into a binary ``value``."""
    return records.select(*keep_cols, encode_json(*MESSAGE_FIELDS).alias("value"))


def screen(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Decode with strict validation; rejected messages get a ``reason`` and keep ``value``."""
    return (
        messages.withColumn("record", decode_json("value"))
        .withColumn("fault", payload_error("value", F.col("record")))
        .select(
            *keep_cols,
            "record.*",
            "fault.*",
            F.when(F.col("fault").isNotNull(), F.col("value")).alias("value"),
        )
    )
