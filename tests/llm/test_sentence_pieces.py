import os
import random
import struct
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor

from tagstream.llm import jobs, piece_model
from tagstream.llm.sentence_pieces import DEFAULT_MODEL, PieceTokenizer
from tests.llm.corpora import collect_by_id, documents
from tests.support import create_df, get_physical_plan

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
UNIGRAM, BPE = 1, 2


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_synthetic_model(path, model_type, extra_piece_type=piece_model.CONTROL):
    """Write a model file with random pieces over a three-letter alphabet and no byte fallback."""
    rng = random.Random(model_type)
    multi_char_pieces = [
        "".join(chars)
        for n in (2, 3, 4)
        for chars in product("▁abc", *["abc"] * (n - 1))
    ]
    pieces = [("<unk>", piece_model.UNKNOWN), ("<x>", extra_piece_type)]
    pieces += [
        (piece, piece_model.NORMAL)
        for piece in [*"▁abc", *rng.sample(multi_char_pieces, 90)]
    ]
    entries = [
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for (piece, piece_type), score in zip(
            pieces, rng.choices(range(-40, -1), k=len(pieces))
        )
    ]
    settings = field(2, bytes([0x18, model_type])) + field(3, field(1, b"identity"))
    path.write_bytes(b"".join(field(1, entry) for entry in entries) + settings)
    return path


def encode_texts(spark, texts, model_path=MODEL_PATH):
    encoded_by_id = collect_by_id(
        PieceTokenizer(model_path).encode(documents(spark, texts)), "token_ids"
    )
    return [encoded_by_id[doc_id][0] for doc_id in range(len(texts))]


def test_corpus_encoding_matches_reference_and_round_trips(spark, corpus_dir, texts):
    actual = collect_by_id(
        jobs.encoded_documents(spark, corpus_dir), "n_tokens", "token_ids", "round_trip"
    )
    expected = REFERENCE_TOKENIZER.encode([text or "" for text in texts])
    assert actual == {
        doc_id: (len(token_ids), token_ids, True)
        for doc_id, token_ids in enumerate(expected)
    }


def test_adjacent_piece_merges_match_reference(spark):
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(n).replace("▁", " ")
        for n in range(259, REFERENCE_TOKENIZER.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(500)]
    texts += [
        char * n + suffix
        for char in " =a."
        for n in range(1, 50)
        for suffix in ("", "y")
    ]
    texts += ["ab" * 2000, "a▁b", "\U0010ffff߿ࠀ\x7f"]
    assert encode_texts(spark, texts) == REFERENCE_TOKENIZER.encode(texts)


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_encoding_matches_reference_with_tied_scores_and_unknown_characters(
    spark, tmp_path, model_type
):
    model_path = write_synthetic_model(tmp_path / "model", model_type)
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaabbbccc ?", k=n % 60)) for n in range(400)]
    assert encode_texts(spark, texts, model_path) == SentencePieceProcessor(
        model_file=str(model_path)
    ).encode(texts)


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceTokenizer(
            write_synthetic_model(tmp_path / "model", BPE, piece_model.USER_DEFINED)
        )


def test_decode_handles_edge_cases(spark):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    invalid_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xFF>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, None, word_id, 2], "the the"),
        ([invalid_byte_id], "�"),
    ]
    cases += [([0, word_id], REFERENCE_TOKENIZER.decode([0, word_id]))]
    cases_df = create_df(spark, cases, "token_ids array<int>, expected string")
    tokenizer = PieceTokenizer()
    assert all(
        row.decoded == row.expected for row in tokenizer.decode(cases_df).collect()
    )
    with pytest.raises(PySparkException, match="out of bounds"):
        tokenizer.decode(
            create_df(spark, [([10**6],)], "token_ids array<int>")
        ).collect()


def test_round_trip_uses_single_python_eval_without_shuffle(spark):
    plan = get_physical_plan(jobs.round_trip(documents(spark, ["text"])))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
