"""Extract the main text of web pages by removing site-level template boilerplate.

The first pass hashes every element subtree, and Spark counts the pages per host that contain it.
The second pass removes the frequent subtrees. Boilerplate that varies between pages, such as
comments and rotating adverts, is then detected from its markup. Parsing twice is cheaper than
storing and shuffling the parsed pages.
"""

from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.llm.arrays import struct_array, text_bytes
from tagstream.llm.corpus import (
    DOC_KEY_TYPE,
    MAX_BROADCAST_BYTES,
    fields,
    document_key,
    map_texts,
    stage,
    stage_with_metrics,
    with_derived_columns,
    join_document_results,
)
from tagstream.llm.html_page import Page
from tagstream.operators.balance import skew_aware_join

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_SUBTREES_ARROW_TYPE = pa.list_(
    pa.struct(
        [("hash", pa.int64()), ("in_content", pa.bool_()), ("n_chars", pa.int64())]
    )
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and share of a host's distinct pages for a subtree to count as a template.

    Articles quote and copy each other, so the thresholds are much higher within the main content.
    The content share is measured over either all of a host's pages or those with the same layout.
    If the pages with a layout share most of their text, they are treated as versions of one
    article and that layout is ignored.
    """

    min_pages: int = 3
    min_share: float = 0.01
    min_content_pages: int = 5
    min_content_share: float = 0.8
    max_common_text: float = 0.5


def _site() -> Column:
    """Hash the URL's host. A page without a host is treated as its own site."""
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    return F.xxhash64(F.coalesce(host, "html")).alias("site")


def _parse_pages(sites: pa.Array, markups: list[bytes]) -> Iterator[Page]:
    for site, markup in zip(sites.to_pylist(), markups):
        yield Page(markup.decode(errors="replace"), site)


def _extract_outlines(batch: pa.RecordBatch, markups: list[bytes]) -> dict:
    digests, layouts, subtrees = [], [], []
    for page in _parse_pages(batch["site"], markups):
        digests.append(page.digest)
        layouts.append(page.layouts())
        subtrees.append(
            [(digest, *content) for digest, content in page.subtrees().items()]
        )
    return {
        "doc": batch["doc"],
        "site": batch["site"],
        "digest": pa.array(digests, pa.int64()),
        "layouts": pa.array(layouts, pa.list_(pa.int64())),
        "subtrees": pa.array(subtrees, _SUBTREES_ARROW_TYPE),
    }


def _find_layout_templates(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return the ``hash`` of each main-content subtree that is frequent within a layout."""
    content = F.filter("subtrees", lambda subtree: subtree["in_content"]).alias(
        "subtrees"
    )
    pages = outlines.select(F.explode("layouts").alias("layout"), "digest", content)
    pages = pages.dropDuplicates(["layout", "digest"])
    page_chars = F.reduce(
        "subtrees.n_chars", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    layout_stats = pages.groupBy("layout").agg(
        F.count("*").alias("layout_pages"), F.sum(page_chars).alias("layout_chars")
    )
    candidates = (
        pages.select("layout", F.inline("subtrees"))
        .groupBy("layout", "hash")
        .agg(F.count("*").alias("n_pages"), F.sum("n_chars").alias("n_chars"))
        .filter(F.col("n_pages") >= thresholds.min_content_pages)
    )
    return (
        skew_aware_join(candidates, layout_stats, "layout")
        .filter(
            F.col("n_pages") >= thresholds.min_content_share * F.col("layout_pages")
        )
        .withColumn("common_chars", F.sum("n_chars").over(Window.partitionBy("layout")))
        .filter(
            F.col("common_chars") < thresholds.max_common_text * F.col("layout_chars")
        )
        .select("hash")
    )


def _find_site_templates(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return the ``hash`` of each subtree that is frequent within a host, regardless of layout."""
    pages = outlines.drop("doc", "layouts").dropDuplicates(["site", "digest"])
    site_stats = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    candidates = (
        pages.select("site", F.inline("subtrees"))
        .groupBy("site", "hash")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if("in_content").alias("n_in_content"),
        )
        .filter(
            F.col("n_pages") >= min(thresholds.min_pages, thresholds.min_content_pages)
        )
    )

    def required_pages(min_pages: int, min_share: float) -> Column:
        return F.greatest(F.lit(min_pages), min_share * F.col("site_pages"))

    min_count = F.when(
        2 * F.col("n_in_content") >= F.col("n_pages"),
        required_pages(thresholds.min_content_pages, thresholds.min_content_share),
    ).otherwise(required_pages(thresholds.min_pages, thresholds.min_share))
    return (
        skew_aware_join(candidates, site_stats, "site")
        .filter(F.col("n_pages") >= min_count)
        .select("hash")
    )


def _find_templates(outlines: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return the ``hash`` of each template subtree. Pages with the same content count once."""
    return (
        _find_site_templates(outlines, thresholds)
        .union(_find_layout_templates(outlines, thresholds))
        .distinct()
    )


def _intersect_hashes(hashes: Container[int], sorted_hashes: np.ndarray) -> list[int]:
    keys = np.fromiter(hashes, np.int64)
    return keys[
        np.searchsorted(sorted_hashes, keys)
        < np.searchsorted(sorted_hashes, keys, "right")
    ].tolist()


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    max_broadcast: int = MAX_BROADCAST_BYTES // 8,
) -> DataFrame:
    """Add ``text`` and ``n_template_blocks`` columns to ``pages (page_id, url, html)``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and comments: one line per block, character references decoded, whitespace collapsed.
    If a page has ``<article>`` or ``<main>``, the text is extracted from that element.
    ``n_template_blocks`` counts the blocks removed only because they match the host's templates.

    Up to ``max_broadcast`` template hashes are broadcast; larger sets are joined to the pages,
    with the same result. Null or empty HTML yields an empty string. A page without a host has no
    template, and duplicate pages, including duplicate rows, count as one page.
    """
    doc_key = document_key("page_id", "url", "html")
    schema = (
        f"doc {DOC_KEY_TYPE}, site long, digest long, layouts array<long>, "
        "subtrees array<struct<hash: long, in_content: boolean, n_chars: long>>"
    )
    html_docs = pages.select(doc_key, _site(), F.col("html").alias("text"))
    outlines = stage(map_texts(html_docs, _extract_outlines, schema))
    templates, metrics = stage_with_metrics(_find_templates(outlines, thresholds))
    if metrics["n_rows"] <= max_broadcast:
        template_hashes = np.sort(templates.toArrow()["hash"].to_numpy())
        pages = pages.withColumn("text", F.lit(None).cast("array<long>"))
    else:
        template_hashes = np.empty(0, np.int64)
        matches = outlines.select("doc", F.inline("subtrees")).join(
            templates, "hash", "left_semi"
        )
        doc_templates = matches.groupBy("doc").agg(F.collect_set("hash").alias("text"))
        pages = join_document_results(pages, doc_templates, fields("text"), doc_key)
    broadcast_hashes = pages.sparkSession.sparkContext.broadcast(template_hashes)

    @F.arrow_udf("text string, n_template_blocks long")
    def remove_templates(
        sites: pa.Array, markups: pa.Array, joined_hashes: pa.Array
    ) -> pa.Array:
        texts, counts = [], []
        for page, page_hashes in zip(
            _parse_pages(sites, text_bytes(markups)), joined_hashes.to_pylist()
        ):
            text, count = page.main_text(
                set(
                    page_hashes
                    or _intersect_hashes(page.subtrees(), broadcast_hashes.value)
                )
            )
            texts.append(text)
            counts.append(count)
        return struct_array(
            text=pa.array(texts, pa.string()),
            n_template_blocks=np.array(counts, np.int64),
        )

    # On the join path, ``text`` temporarily holds the page's template hashes up to this point.
    extracted = remove_templates.asNondeterministic()(_site(), "html", "text")
    return with_derived_columns(pages, extracted, fields("text", "n_template_blocks"))
