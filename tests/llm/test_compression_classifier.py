import zlib
from statistics import fmean

import pytest

from tagstream.llm import compression_classifier, jobs
from tagstream.llm.compression_classifier import fit_classifier
from tests.llm.corpora import collect_by_id, documents, generate_text, write_corpus
from tests.support import create_df, stored


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def create_labels_df(spark, labels):
    return create_df(spark, labels, "doc_id long, label int")


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return collect_by_id(
        jobs.quality_scores(spark, corpus_dir), "held_out", "score", "predicted"
    )


def test_assigns_probability_to_every_document(scores, texts):
    assert sorted(scores) == list(range(len(texts)))
    for doc_id, (held_out, score, predicted) in scores.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    assert scores[texts.index(None)][1] == scores[texts.index("")][1]


def test_held_out_predictions_are_accurate_and_calibrated(scores, sample_dir):
    labels = [row for row in stored(sample_dir, "labels") if is_held_out(row["doc_id"])]
    outcomes = [(row["quality"], *scores[row["doc_id"]][1:]) for row in labels]
    assert fmean(label == predicted for label, _, predicted in outcomes) >= 0.95
    assert fmean(not predicted for label, _, predicted in outcomes if not label) >= 0.75
    assert fmean((label - score) ** 2 for label, score, _ in outcomes) < 0.04


def test_scores_depend_only_on_text_and_training_labels(
    spark, scores, texts, sample_dir, tmp_path
):
    labels = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"]))
        for row in stored(sample_dir, "labels")
    ]
    modified_rows = [
        (doc_id, text, "xx", "elsewhere")
        for doc_id, text in reversed(list(enumerate(texts)))
    ]
    modified_dir = write_corpus(spark, tmp_path, documents=modified_rows, labels=labels)
    rescored_df = jobs.quality_scores(spark, modified_dir)
    assert collect_by_id(rescored_df, "score") == {
        doc_id: pytest.approx(row[1:2]) for doc_id, row in scores.items()
    }


def test_fit_respects_sample_size_limits(spark, monkeypatch):
    samples = []
    original_build = compression_classifier._build_dictionary
    monkeypatch.setattr(
        compression_classifier,
        "_build_dictionary",
        lambda sample, size: samples.append(sample) or original_build(sample, size),
    )
    docs = documents(
        spark, [f"<{generate_text(n, 200 if n % 2 else 5)}" for n in range(60)]
    )
    fit_classifier(
        docs,
        create_labels_df(spark, [(n, n % 2) for n in range(60)]),
        10,
        max_bytes=5000,
    )
    negative_sample, positive_sample = samples[-2:]
    assert negative_sample.count(b"<") == 10 and 3500 < len(positive_sample) <= 5000


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(0, 1), (0, 1), (1, 1), (2, 0), (None, 0), (1, None)], 3 / 4)],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, ["good", "better", None])
    scored_df = fit_classifier(docs, create_labels_df(spark, labels)).classify(docs)
    assert [row.score for row in scored_df.collect()] == pytest.approx([share] * 3)


def test_fits_with_one_short_example_per_class(spark):
    docs = documents(spark, ["a", "$"])
    scored_df = fit_classifier(
        docs, create_labels_df(spark, [(0, 1), (1, 0)])
    ).classify(docs)
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
