"""Column expressions for post IDs, hashtags and text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.functions.columns import ColumnOrName, as_column

ID_DIGITS = 6

_TAG_TOKEN_PATTERN = r"(?<![^ \t\r\n])#([^ \t\r\n]+)"
_HASH_TOKEN_PATTERN = r"(?U)#(?<!\S#)[^ \t\r\n]*"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def format_post_id(number: ColumnOrName) -> Column:
    """Format a number as a post ID, zero-padded to at least six digits and never truncated."""
    digits = as_column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(ID_DIGITS)), "0")


def compose_text(sentence: ColumnOrName, tags: ColumnOrName) -> Column:
    """Build post text by appending one ``#tag`` token per tag to ``sentence``, in order."""
    return F.concat_ws(" #", sentence, tags)


def tag_label(tag: ColumnOrName) -> Column:
    """Return ``#tag``, or null if the tag is null."""
    return F.concat(F.lit("#"), tag)


def format_report_line(tag: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``#tag: count``, or null if the tag is null."""
    return F.concat(tag_label(tag), F.lit(": "), as_column(count).cast("string"))


def distinct_tags(tags: ColumnOrName = "hashtags") -> Column:
    """Deduplicate a tag array and drop null elements."""
    return F.array_except(tags, F.array(F.lit(None).cast("string")))


def extract_tags(text: ColumnOrName) -> Column:
    """Extract ``#tag`` tokens in order, stripping the first ``#`` from each."""
    return F.regexp_extract_all(text, F.lit(_TAG_TOKEN_PATTERN), 1)


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, excluding tokens that start with ``#``."""
    text_without_tags = F.regexp_replace(
        F.coalesce(text, F.lit("")), _HASH_TOKEN_PATTERN, ""
    )
    return F.regexp_extract_all(F.lower(text_without_tags), F.lit(_WORD_PATTERN), 0)
