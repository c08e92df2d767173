"""DuckDB SQL fragments shared across jobs."""

from tagstream.schemas import POST_FIELDS


def try_parse_timestamp(column: str) -> str:
    """Build SQL that parses a string column as an ISO timestamp, returning NULL if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'
        THEN TRY_CAST({column} AS TIMESTAMP) END"""


def floor_time(timestamp: str, seconds: int) -> str:
    """Build SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, make_timestamp(epoch_us({timestamp})))"
    )


def next_tick(timestamp: str) -> str:
    """Build SQL for the first five-second boundary strictly after a timestamp."""
    return f"{floor_time(timestamp, 5)} + INTERVAL 5 SECOND"


def format_iso_timestamp(timestamp: str) -> str:
    """Build SQL that formats an ISO timestamp with six fractional digits, omitted if all zero."""
    return f"regexp_replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '[.]0{{6}}$', '')"


def json_text(field: str) -> str:
    """Build SQL that extracts a string field from the JSON object ``doc``."""
    return f"json_extract_string(doc, '$.{field}') AS {field}"


def json_int(field: str) -> str:
    """Build SQL that extracts a 32-bit integer field from the JSON object ``doc``."""
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.{field}') AS INTEGER) END AS {field}"""


def ranked_counts(occurrences: str) -> str:
    """Build SQL for ranked tag counts from a relation with one ``hashtag`` row per occurrence."""
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag NULLS FIRST) AS rank,
       hashtag, count(*) AS count
FROM {occurrences} GROUP BY hashtag"""


POST_COLUMNS = ", ".join(POST_FIELDS)
ORDER_BY_COUNT = "ORDER BY count DESC, hashtag NULLS FIRST"

JSON_TAGS = """CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY'
    THEN json_extract_string(doc, '$.hashtags[*]') END"""
JSON_POST = f"""{json_text("id")}, {json_text("text")}, {json_text("username")},
    {json_text("created_at")}, {JSON_TAGS} AS hashtags,
    {json_int("likes")}, {json_int("retweets")}"""

# Messages with the payload parsed into ``json`` (if valid) and ``doc`` (if a JSON object).
MESSAGES = """(
    SELECT *, CASE WHEN json_type(json) = 'OBJECT' THEN json END AS doc
    FROM (SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS json FROM topic_messages))"""
MESSAGE_TAGS = f"""(
    SELECT partition_id, msg_offset, appended_at, unnest({JSON_TAGS}) AS hashtag FROM {MESSAGES})"""

# Files with the content parsed into ``docs``; NULL unless it is a valid JSON array of objects.
FILES = """(
    SELECT *, CASE WHEN json_type(json) = 'ARRAY'
                    AND len(list_filter(json_type(json, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                   THEN json_extract(json, '$[*]') END AS docs
    FROM (SELECT *, TRY_CAST(content AS JSON) AS json FROM post_files))"""
FILE_POSTS = f"""(
    SELECT file_id, item_no, {JSON_POST}
    FROM (SELECT file_id, unnest(docs) AS doc,
                 CAST(generate_subscripts(docs, 1) - 1 AS INTEGER) AS item_no FROM {FILES}))"""

DATED_POSTS = f"""(
    SELECT *, {try_parse_timestamp("created_at")} AS posted_at, CAST(posted_at AS DATE) AS post_day
    FROM posts)"""
# One row per post and distinct non-null tag.
POST_TAGS = f"(SELECT *, unnest(list_distinct(hashtags)) AS hashtag FROM {DATED_POSTS})"
# One row per received record and ``hashtags`` element.
RECEIVED_TAGS = "(SELECT *, unnest(hashtags) AS hashtag FROM received_posts)"

# Latest committed offset per consumer group and partition.
COMMITTED_OFFSETS = """(
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, partition_id
                               ORDER BY committed_at DESC, next_offset DESC) = 1)"""
