from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import collect_by_id, write_corpus
from tests.llm.test_sentence_pieces import MODEL_PATH
from tests.support import stored


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    tables = {
        name: stored(sample_dir, name) for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {row["doc_id"] for row in tables["labels"] if row["quality"]}
    english_texts = (
        doc["text"]
        for doc in tables["documents"]
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    )
    # Build new texts by reversing the word order of high-quality documents.
    words = " ".join(english_texts).split()[::-1]
    synthetic_texts = [
        " ".join(words[start : start + 150]) for start in range(0, 12_000, 1000)
    ]
    footer = synthetic_texts[0]
    question = tables["benchmark"][0]["text"]
    injected_texts = {2000 + n: f"{synthetic_texts[1 + n]}\n{footer}" for n in range(5)}
    injected_texts |= {
        2005: "\n".join(["SPAM!!! $$$ " * 900, footer]),
        2006: synthetic_texts[1] + " again",
        2007: f"{synthetic_texts[7]} {question}",
    }
    tables["documents"] += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]

    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, **tables))
    decode = SentencePieceProcessor(model_file=str(MODEL_PATH)).decode
    actual = collect_by_id(result_df, "token_ids", "round_trip")
    assert {
        doc_id: decode(token_ids)
        for doc_id, (token_ids, _) in actual.items()
        if doc_id in injected_texts
    } == {
        **{2000 + n: synthetic_texts[1 + n] for n in range(4)},
        2004: injected_texts[2004],
    }
    assert all(is_lossless for _, is_lossless in actual.values())
    assert len(actual) > 0.7 * len(tables["documents"])
