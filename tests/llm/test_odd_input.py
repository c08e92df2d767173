"""Test all operators and stages on nulls, duplicates, long texts, column collisions and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagstream.llm import jobs
from tagstream.llm.corpus import read_corpus
from tagstream.llm.decontamination import find_contamination
from tagstream.llm.language_model import score_texts
from tagstream.llm.line_dedup import remove_common_lines
from tagstream.llm.near_dedup import mark_near_duplicates
from tagstream.llm.quality_rules import apply_quality_rules
from tagstream.llm.sentence_pieces import PieceTokenizer
from tagstream.llm.site_templates import extract_main_text
from tagstream.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

INTERNAL_COLUMN_NAMES = [
    "doc",
    "doc_",
    "Found",
    "value",
    "hash",
    "host",
    "node",
    "row",
    "site",
    "label",
]


def classify(docs, data_dir):
    return jobs.quality_classifier(docs, data_dir).classify(docs)


def extract(docs, _):
    pages_df = docs.withColumns(
        {"page_id": docs.doc_id, "url": docs.source, "html": docs.text}
    )
    return extract_main_text(pages_df)


def decontaminate(docs, data_dir):
    return find_contamination(
        docs, read_corpus(docs.sparkSession, data_dir, "benchmark")
    )


# Maps each operator name to its transform and one of the columns it adds.
OPERATORS = {
    "classifier": (classify, "score"),
    "pieces": (lambda docs, _: PieceTokenizer().encode(docs), "token_ids"),
    "lines": (lambda docs, _: remove_common_lines(docs), "n_dropped"),
    "substrings": (lambda docs, _: remove_repeated_substrings(docs), "kept_bytes"),
    "rules": (lambda docs, _: apply_quality_rules(docs), "kept"),
    "pages": (extract, "n_template_blocks"),
    "model": (lambda docs, _: score_texts(docs, F.col("doc_id") > 3).docs, "score"),
    "benchmark": (decontaminate, "spans"),
    "near": (lambda docs, _: mark_near_duplicates(docs), "kept"),
}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "en", "host", 0)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ]
    rows += [(20, generate_text(1, 90))] * 2 + [
        (20, "same id"),
        (None, "no id"),
        (None, None),
    ] * 2
    output_columns = [output_column for _, output_column in OPERATORS.values()]
    colliding_columns = {
        name: F.lit("untouched") for name in INTERNAL_COLUMN_NAMES + output_columns
    }
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    table(spark, "documents", rows).withColumns(colliding_columns).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(odd_docs, corpus_dir, name):
    transform, output_column = OPERATORS[name]
    result_df = transform(odd_docs, corpus_dir)
    result_rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in result_rows) == sorted(
        str(row[0]) for row in odd_docs.collect()
    )
    assert all(
        row[column] == "untouched"
        for row in result_rows
        for column in INTERNAL_COLUMN_NAMES
    )
    assert result_df.columns.count(output_column) == 1
    assert all(row[output_column] not in (None, "untouched") for row in result_rows)
    assert len({str(row) for row in result_rows if row.doc_id in (20, None)}) == 4

    empty_df = transform(odd_docs.filter("doc_id < 0"), corpus_dir)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases(spark, odd_docs, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_docs, corpus_dir)
    n_duplicates = 4 if stage is corpus_pipeline.dedup_documents else 0
    assert len(result_df.collect()) == odd_docs.count() - n_duplicates
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == read_corpus(spark, corpus_dir).dtypes
        assert result_df.exceptAll(odd_docs.select(result_df.columns)).isEmpty()

    empty_df = stage(spark, odd_docs.limit(0), corpus_dir)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
