"""Decode a topic's messages and archive them in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from tagstream.functions.payloads import decode_json
from tagstream.functions.times import iso_label
from tagstream.schemas import MESSAGE_SCHEMA, TOPIC_SCHEMA
from tagstream.sources import storage
from tagstream.streaming.consumer import Consumer

STORED = "stored"
QUARANTINED = "quarantined"

_PARTITIONS = [StructField("outcome", StringType()), StructField("hour", StringType())]
_SCHEMA = StructType([*TOPIC_SCHEMA, *MESSAGE_SCHEMA, *_PARTITIONS])


class MessageArchive(Consumer):
    """Appends every message exactly once to ``messages/outcome=.../hour=yyyy-MM-ddTHH``.

    JSON objects are stored with their twelve fields; other payloads are quarantined as raw bytes.
    Both outcomes are partitions of one file sink, so they commit atomically.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_malformed = F.col("record").isNull()
        decoded_df = stream.withColumn("record", decode_json("value")).select(
            "msg_offset",
            "partition_id",
            "appended_at",
            F.when(is_malformed, F.col("value")).alias("value"),
            "record.*",
            F.when(is_malformed, QUARANTINED).otherwise(STORED).alias("outcome"),
            F.substring_index(iso_label("appended_at"), ":", 1).alias("hour"),
        )
        sink = decoded_df.writeStream.format("parquet").option(
            "path", f"{self.output}/messages"
        )
        return sink.partitionBy("outcome", "hour")

    def result(self, spark: SparkSession) -> DataFrame:
        """Return all archived messages with their ``outcome``."""
        return storage.read_or_empty(spark, f"{self.output}/messages", _SCHEMA)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return stored and quarantined counts and the offset range per hour and partition."""
        hour_start = F.concat("hour", F.lit(":00:00Z")).cast("timestamp")
        return (
            self.result(spark)
            .groupBy("hour", "partition_id")
            .agg(
                F.count_if(F.col("outcome") == STORED).alias("n_stored"),
                F.count_if(F.col("outcome") == QUARANTINED).alias("n_quarantined"),
                F.min("msg_offset").alias("min_offset"),
                F.max("msg_offset").alias("max_offset"),
            )
            .select(hour_start.alias("hour_start"), "*")
            .drop("hour")
        )
