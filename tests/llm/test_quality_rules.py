import re
from collections import Counter

from tagstream.llm import jobs
from tagstream.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpora import collect_by_id, documents, table
from tests.support import get_physical_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_quality_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_unique_words(doc_id, n_words):
    return " ".join(chr(0x4E00 + 100 * doc_id + n) * 4 for n in range(n_words))


def test_report_matches_reference_metrics(spark, corpus_dir, texts):
    actual = collect_by_id(
        jobs.quality_rule_report(spark, corpus_dir),
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    assert len(actual) == len(texts)
    for doc_id, (*metrics, base_failed, is_kept) in actual.items():
        assert tuple(metrics) == compute_quality_metrics(texts[doc_id] or "")
        assert base_failed == (metrics[0] < 10 or 5 * metrics[4] > metrics[0]) and not (
            base_failed and is_kept
        )
    kept_flags = [
        is_kept for *_, base_failed, is_kept in actual.values() if not base_failed
    ]
    assert sum(kept_flags) > 0.95 * len(kept_flags)


def test_report_does_not_shuffle_text_column(spark, corpus_dir):
    plan = get_physical_plan(jobs.quality_rule_report(spark, corpus_dir))
    assert "text#" not in plan[: plan.index("Join")]


def test_thresholds_are_inclusive(spark):
    repeated_prefix = "a b c d e a b c d e "
    texts = [
        generate_unique_words(0, 10),
        generate_unique_words(1, 9),
        repeated_prefix + generate_unique_words(2, 40),
        repeated_prefix + generate_unique_words(3, 39),
    ]
    actual = collect_by_id(apply_quality_rules(documents(spark, texts)), "kept")
    assert actual == {0: (True,), 1: (False,), 2: (True,), 3: (False,)}


def test_boilerplate_is_counted_per_host_and_per_document(spark):
    def build_footer(n):
        return (
            f"Page  {n % 10} of OUR site" if n % 2 else f" page {n % 10} of our site\r"
        )

    hosts = ["busy"] * 3 + [None] * 3 + ["quiet"] * 2
    rows = [
        (n, f"{generate_unique_words(n, 12)}\n{build_footer(n)}", "en", host)
        for n, host in enumerate(hosts)
    ]
    rows += [
        rows[-1],
        (8, f"{build_footer(8)}\n{generate_unique_words(8, 9)}", "en", "busy"),
    ]
    rows += [(9, f"{build_footer(9)}\na b c d e f g h i j", "en", "busy")]
    rows += [
        (
            10,
            "\n".join([generate_unique_words(10, 90), *[build_footer(10)] * 3]),
            "en",
            "alone",
        )
    ]
    docs = table(spark, "documents", rows)
    result_df = apply_quality_rules(docs, limits=QualityThresholds(max_line_docs=2))
    assert collect_by_id(result_df, "text", "n_removed_lines", "depleted", "kept") == {
        **{n: (generate_unique_words(n, 12), 1, False, True) for n in range(6)},
        **{n: (text, 0, False, True) for n, text, *_ in (rows[6], rows[7], rows[-1])},
        8: (generate_unique_words(8, 9), 1, True, False),
        9: ("a b c d e f g h i j", 1, True, False),
    }


def test_short_line_is_removed_only_above_host_share_threshold(spark):
    texts = [
        f"{generate_unique_words(n, 10)}\n{'rare' if n < 3 else 'common'}"
        for n in range(10)
    ]
    thresholds = QualityThresholds(max_line_docs=2, max_line_share=0.3)
    actual = collect_by_id(
        apply_quality_rules(documents(spark, texts), limits=thresholds),
        "n_removed_lines",
    )
    assert actual == {n: (int(n >= 3),) for n in range(10)}


def test_long_boilerplate_line_is_removed_regardless_of_host_size(spark):
    line_doc_counts = {
        "Sign up to our newsletter and never miss a story again": 6,
        "字" * 31: 6,
        "Thank you so much": 6,
        "This line is in just as many documents as it may be": 5,
    }
    texts = [line for line, n_docs in line_doc_counts.items() for _ in range(n_docs)]
    text_host_pairs = [(text, host) for host in ("small", "hot") for text in texts] + [
        ("", "hot")
    ] * 4000
    docs = table(
        spark,
        "documents",
        [(n, text, "en", host) for n, (text, host) in enumerate(text_host_pairs)],
    )
    actual = collect_by_id(
        apply_quality_rules(docs), "n_removed_lines", "depleted", "kept"
    )
    small_host_rows, hot_host_rows = (
        [actual[offset + n] for n in range(len(texts))] for offset in (0, len(texts))
    )
    assert small_host_rows[:12] == hot_host_rows[:12] == [(1, True, False)] * 12
    # The short line appears in about a quarter of the small host's documents but is rare on the hot host.
    assert (
        small_host_rows[12:18] == [(1, True, False)] * 6
        and hot_host_rows[12:18] == [(0, False, False)] * 6
    )
    assert small_host_rows[18:] == hot_host_rows[18:] == [(0, False, True)] * 5
