"""Explicit schemas for posts, messages and stored tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The wire format: the seven fields of a post, and the five that the producer adds.
_POST_TYPES = {
    "id": StringType(),
    "text": StringType(),
    "username": StringType(),
    "created_at": StringType(),
    "hashtags": ArrayType(StringType()),
    "likes": IntegerType(),
    "retweets": IntegerType(),
}
_MESSAGE_TYPES = _POST_TYPES | {
    "total_likes": IntegerType(),
    "total_retweets": IntegerType(),
    "viral_score": FloatType(),
    "streaming_timestamp": StringType(),
    "batch_id": StringType(),
}
_WIDENED_TYPES = {
    "total_likes": LongType(),
    "total_retweets": LongType(),
    "viral_score": DoubleType(),
}

POST_FIELDS = tuple(_POST_TYPES)
MESSAGE_FIELDS = tuple(_MESSAGE_TYPES)

POST_SCHEMA = _struct(**_POST_TYPES)
MESSAGE_SCHEMA = _struct(**_MESSAGE_TYPES)
# The producer-side message schema, before consumers narrow the metrics to 32 bits.
SENT_MESSAGE_SCHEMA = _struct(**_MESSAGE_TYPES | _WIDENED_TYPES)

TOPIC_SCHEMA = _struct(
    msg_offset=LongType(),
    partition_id=LongType(),
    appended_at=TimestampType(),
    value=BinaryType(),
)
COMMIT_SCHEMA = _struct(
    group_id=StringType(),
    partition_id=LongType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)

TABLE_SCHEMAS = {
    "posts": _struct(seq=LongType(), **_POST_TYPES),
    "received_posts": _struct(
        arrival_no=LongType(), received_at=TimestampType(), **_MESSAGE_TYPES
    ),
    "send_batches": _struct(
        attempt_id=LongType(),
        run_id=LongType(),
        run_total=LongType(),
        batch_no=IntegerType(),
        batch_size=IntegerType(),
        streaming_timestamp=StringType(),
        started_at=TimestampType(),
        finished_at=TimestampType(),
        acked=BooleanType(),
        error_text=StringType(),
    ),
    "post_files": _struct(
        file_id=LongType(), file_name=StringType(), content=StringType()
    ),
    "topic_messages": TOPIC_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    "tag_pool": _struct(tag=StringType(), topic=StringType()),
}


def only(schema: StructType, *field_names: str) -> StructType:
    """Prune a schema to the named fields, for readers that can skip the rest."""
    return StructType([schema[name] for name in field_names])
