"""Report jobs over a directory of corpus tables, each with the signature ``(spark, data_dir)``.

Each job applies one operator to a whole table and returns one row per document or page, with
digests in place of long texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.compression_classifier import CompressionClassifier, fit_classifier
from tagstream.llm.corpus import read_corpus
from tagstream.llm.decontamination import find_contamination
from tagstream.llm.language_model import SCORE_COLUMNS, score_texts
from tagstream.llm.line_dedup import remove_common_lines
from tagstream.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from tagstream.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from tagstream.llm.sentence_pieces import PieceTokenizer
from tagstream.llm.site_templates import extract_main_text
from tagstream.llm.substring_dedup import remove_repeated_substrings


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Train a classifier on the quality labels of an 80% split of ``docs``."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels").filter(~_in_fold(0, 5))
    return fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = read_corpus(spark, data_dir)
    scored = quality_classifier(docs, data_dir).classify(docs)
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def round_trip(docs: DataFrame) -> DataFrame:
    """Tokenize each document and check that the ids decode to its text, treating null as empty."""
    encoded = PieceTokenizer().encode_and_decode(docs)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and decode it again."""
    return round_trip(read_corpus(spark, data_dir))


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after deduplicating lines shared by five or more documents."""
    text_digest = _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256")
    cleaned = remove_common_lines(read_corpus(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


COMMON_LINE_REPORT_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> owner) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
                       FILTER (owner IS NULL OR doc_id = owner), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing repeated substrings of at least 400 bytes."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeated_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics and apply quality rules with and without per-source boilerplate."""
    evaluated = apply_quality_rules(read_corpus(spark, data_dir))
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    held_out = _in_fold(2, 7)
    scored = score_texts(read_corpus(spark, data_dir), ~held_out).docs
    return scored.select("doc_id", held_out.alias("held_out"), *SCORE_COLUMNS)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% word bigram similarity and mark one per cluster to keep."""
    marked = mark_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")
