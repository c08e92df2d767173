import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagstream.llm import corpus, jobs
from tagstream.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import create_df, get_physical_plan, stored


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_report_matches_brute_force_ngram_lookup(spark, corpus_dir, sample_dir, texts):
    ngram_index = defaultdict(set)
    for item in stored(sample_dir, "benchmark"):
        words = words_of(item["text"])
        for start in range(max(1, len(words) - 12)):
            ngram_index[tuple(words[start : start + 13])].add(str(item["item_id"]))
    expected, lengths = {}, set(map(len, ngram_index))
    for doc_id, words in enumerate(map(words_of, texts)):
        matched_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            contaminated,
        )
    report_df = jobs.contamination_report(spark, corpus_dir)
    assert collect_by_id(report_df, *report_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())


@pytest.mark.parametrize("automaton_bytes", [100, 10**6])
def test_span_offsets_refer_to_original_text(spark, automaton_bytes):
    # Synthetic benchmark questions and answers.
    long_question = generate_text("question", 15)
    items = [
        (10, long_question, "Déjà vu"),
        (9, "déjà-VU?", None),
        (9, "déjà vu", "?!"),
        (None, "lone", ""),
    ]
    benchmark_df = create_df(
        spark, items, "item_id long, question string, answer string"
    )
    texts = [
        f"😀 é: {long_question.upper()}, déjà_vu! And lone",
        long_question.split(" ", 3)[3],
        "xdéjà vu, déjà vux, DÉJÀ VU, déjà",
        "vu lone" + " filler" * 18,
        "lone" + " filler" * 20,
        None,
    ]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark_df,
        ["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated") == {
        0: (21, 18, ["10", "9"], True),
        1: (12, 0, [], False),
        2: (7, 0, [], False),
        3: (20, 1, [], True),
        4: (21, 1, [], False),
        5: (0, 0, [], False),
    }
    passages = [
        texts[0][span.start : span.end]
        for span in collect_by_id(result_df, "spans")[0][0]
    ]
    assert passages == [f"{long_question.upper()}, déjà_vu", "lone"]


@pytest.mark.parametrize("max_broadcast_bytes", [0, corpus.MAX_BROADCAST_BYTES])
def test_multi_pass_matches_single_pass_without_checkpointing_text(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    items = [generate_text(f"item {n}", 20) for n in range(4)]
    benchmark_df = table(spark, "benchmark", list(enumerate(items)))
    input_rows = [
        (1, items[0]),
        (1, items[0]),
        (1, items[1]),
        (None, " and ".join(items)),
    ]
    input_rows += enumerate(EDGE_CASE_TEXTS)
    schema = "doc_id long, text string, doc string, found string, spans string"
    docs = create_df(
        spark, [(*row, "own", "own", "replaced") for row in input_rows], schema
    )

    def collect_results(**options):
        result_df = find_contamination(docs, benchmark_df, **options)
        return sorted(map(str, result_df.select(sorted(result_df.columns)).collect()))

    expected = collect_results()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert collect_results(automaton_bytes=1000) == expected
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    columns = {name for path in new_files for name in pq.read_schema(path).names}
    assert "spans" in columns and "text" not in columns


def test_empty_benchmark_matches_nothing_in_single_pass_without_shuffle(spark):
    result_df = find_contamination(
        documents(spark, ["some text"]), table(spark, "benchmark", [])
    )
    plan = get_physical_plan(result_df.filter("not contaminated"))
    assert plan.count("find_windows") == 1 and "Exchange" not in plan
    assert collect_by_id(result_df, "n_words", "n_hit", "contaminated") == {
        0: (2, 0, False)
    }
