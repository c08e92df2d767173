import numpy as np
import pytest
from pyspark.errors import PySparkException

from tagstream.llm.token_counts import count_tokens, list_token_files
from tests.support import create_df, rows

EOS_TOKEN_ID = 9


def read_documents(path, tokens):
    documents, start = [], 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            documents.append(
                (f"file:{path}", len(documents), start, position - start, True)
            )
            start = position + 1
    if start < len(tokens):
        documents.append(
            (f"file:{path}", len(documents), start, len(tokens) - start, False)
        )
    return documents


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), (">u4", 7), ("<u2", 2**22)]
)
def test_counts_match_sequential_scan_for_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "random": np.random.default_rng(0).integers(12, size=500).tolist(),
        "long document": [1] * 300 + [EOS_TOKEN_ID],
        "only separators": [EOS_TOKEN_ID] * 9,
        "no separator": [2] * 20,
        "separator's bytes in other ids": [
            EOS_TOKEN_ID << 8,
            0,
            EOS_TOKEN_ID << 8 | EOS_TOKEN_ID,
            EOS_TOKEN_ID,
            1,
        ],
        "empty": [],
    }
    for name, tokens in files.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID, dtype, block_tokens
    )
    expected = [
        row
        for name, ids in files.items()
        for row in read_documents(tmp_path / name, ids)
    ]
    assert rows(counts_df) == sorted(expected)


def test_handles_duplicate_null_and_empty_file_listings(spark, tmp_path):
    np.array([1, EOS_TOKEN_ID], "<u2").tofile(tmp_path / "a")
    path = f"file:{tmp_path}/a"
    listing = [(path, 4, 1), (path, 4, 2), (None, 4, 3), (path, None, 4)]
    files_df = create_df(spark, listing, "path string, length long, block_no int")
    assert rows(count_tokens(files_df, EOS_TOKEN_ID)) == [(path, 0, 0, 1, True)]
    assert rows(count_tokens(files_df.limit(0), EOS_TOKEN_ID)) == []


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\1\0\2")
    with pytest.raises(PySparkException, match="cut ends in the middle"):
        count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID)
