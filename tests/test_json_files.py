import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tagstream.schemas import POST_FIELDS
from tagstream.session import default_settings
from tagstream.sources import json_files, raw_files
from tagstream.sources.post_table import PostTable
from tagstream.sources.tables import read_table
from tests.odd_tables import BAD_FILES
from tests.support import create_df, rows, create_tagged_posts

# Synthetic posts whose strings and extra keys resemble JSON array element boundaries.
EDGE_CASE_RECORDS = [
    {
        "id": str(n),
        "text": text,
        "hashtags": ["],[", "é😀"],
        "extra": [{"a": [1, {}]}, {"b": ","}],
    }
    for n, text in enumerate(
        ['},{"id": "x"},{', "\\", '\\"', "\\" * 41, '"' * 7, "[[[", "", ",]"]
    )
]


def write_files(path, **contents):
    path.mkdir(parents=True)
    for name, content in contents.items():
        text = content if isinstance(content, str) else json.dumps(content)
        (path / name).write_text(text, encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("block_bytes", [3, 16, 301, 10**6])
def test_parsed_records_are_independent_of_block_size(spark, tmp_path, block_bytes):
    compact = json.dumps(EDGE_CASE_RECORDS, separators=",:", ensure_ascii=False)
    indented = f"\n{json.dumps(EDGE_CASE_RECORDS, indent=2)} \n"
    valid = {"compact": compact, "indented": indented, "none": "[    ]"}
    invalid = [
        *BAD_FILES,
        compact[:-1],
        f"{compact[:-1]},]",
        f"[   ,{compact[1:]}",
        "[{},   ,{}]",
    ]
    invalid += [
        compact * 2,
        f'{{"posts":{compact},"a":1}}',
        f'{compact[:-1]},{{"a":"}}]',
    ]
    files = valid | {f"bad{n}": text for n, text in enumerate(invalid)}
    input_dir = write_files(tmp_path / "in put", **files)
    posts = json_files.read_json_arrays(spark, input_dir, block_bytes=block_bytes)
    file_name = F.substring_index("path", "/", -1)
    assert rows(posts.select(file_name, "item_no", "id", "text", "hashtags")) == [
        (name, n, post["id"], post["text"], post["hashtags"])
        for name in ("compact", "indented")
        for n, post in enumerate(EDGE_CASE_RECORDS)
    ]


def test_oversized_chunk_raises_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "MAX_PIECE_BYTES", 100)
    input_dir = write_files(tmp_path / "in", giant=[{"text": "x" * 200}])
    with pytest.raises(
        PySparkException, match="giant cannot be cut .* more than the 100"
    ):
        json_files.read_json_arrays(spark, input_dir, block_bytes=16)


@pytest.mark.parametrize(
    ("pattern", "found"),
    [
        ("a/x", "a/x"),
        ("a", "a/x"),
        ("*", "a/x b/y"),
        ("{a,[^a]}/?", "a/x b/y"),
        ("*/full", ""),
    ],
)
def test_finds_empty_files_matching_glob(spark, tmp_path, pattern, found):
    write_files(tmp_path / "a", x="", full="[]", _SUCCESS="")
    write_files(tmp_path / "b", y="")
    empty_files = rows(raw_files.find_empty_files(spark, f"{tmp_path}/{pattern}"))
    assert empty_files == [(f"file:{tmp_path}/{name}",) for name in found.split()]


def test_unnumbered_files_are_ordered_across_partitions(spark):
    records = [(n, None, f"file{n // 2:03}", n % 2) for n in range(200)]
    posts = create_df(
        spark, records, "id long, file_id long, path string, item_no long"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed = json_files.with_file_order_index(posts)
    assert rows(indexed.select("index", "id")) == [(n, n) for n in range(200)]


@pytest.mark.parametrize("block_bytes", [1, 10**6])
def test_unparseable_files_are_reported_by_path(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(json_files, "BLOCK_BYTES", block_bytes)
    files = {"10_b": [{"id": "c"}], "9 a+%41": [{"id": "a"}, {"id": "b"}], "none é": []}
    input_dir = write_files(
        tmp_path / "in", **files, **{"no bytes": "", "3 cut+%20": "[{"}
    )
    loaded = json_files.load_post_folder(spark, input_dir, str(tmp_path / "out"))
    assert rows(loaded.rejected) == [
        (f"file:{input_dir}/3 cut+%20",),
        (f"file:{input_dir}/no bytes",),
    ]
    indexed = json_files.with_file_order_index(loaded.posts).select("index", "id")
    assert rows(indexed) == [(0, "a"), (1, "b"), (2, "c")]


def test_same_named_files_in_different_directories_load_separately(spark, tmp_path):
    for subdir, content in {"a": [{"id": "x"}], "b": "[", "c": [{"id": "y"}]}.items():
        write_files(tmp_path / "in" / subdir, posts=content)
    loaded = json_files.load_post_folder(
        spark, f"{tmp_path}/in/*/posts", str(tmp_path / "out")
    )
    assert rows(loaded.rejected) == [(f"file:{tmp_path}/in/b/posts",)]
    indexed = json_files.with_file_order_index(loaded.posts).select("index", "id")
    assert rows(indexed) == [(0, "x"), (1, "y")]


def test_write_json_lines_round_trips_and_overwrites_previous_dataset(
    spark, odd_dir, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of the dataset")
    posts = read_table(spark, odd_dir, "posts")
    json_files.write_json_lines(create_tagged_posts(spark, [["old"]]), str(tmp_path))
    dataset = json_files.write_json_lines(posts.repartition(3), str(tmp_path))
    size_bytes = sum(
        part.stat().st_size for part in (tmp_path / "posts").glob("part-*")
    )
    assert rows(dataset.posts) == rows(posts)
    assert rows(dataset.summary) == [(posts.count(), size_bytes, size_bytes / 1024**2)]
    assert unrelated_file.exists()


def test_write_json_lines_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    write_files(tmp_path / "posts", precious="keep me")
    with pytest.raises(FileExistsError):
        json_files.write_json_lines(create_tagged_posts(spark, [["a"]]), str(tmp_path))
    assert (tmp_path / "posts/precious").read_text() == "keep me"


def test_json_lines_are_indexed_in_file_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", b='{"id":"x"}\n' * 2, a='{"id":"z"}\n{\n\n{"id":"y"}'
    )
    loaded = json_files.load_post_lines(spark, input_dir, str(tmp_path / "out"))
    assert rows(loaded.posts.select("index", "id")) == list(enumerate("zyxx"))
    assert rows(loaded.rejected) == [(f"file:{input_dir}/a", "{")]


def test_upsert_is_idempotent_and_ignores_uncommitted_version(spark, tmp_path):
    table = PostTable(
        str(tmp_path / "table"), initial=create_tagged_posts(spark, [["a"], ["b"]])
    )
    incoming = [
        {"id": "1", "likes": 1},
        {"id": "1", "likes": 2},
        {"id": "2"},
        {"text": "no id"},
    ]
    input_dir = write_files(tmp_path / "in", good=incoming, bad="[")

    outcomes = rows(
        table.merge_files(spark, input_dir).select("id", "likes", "outcome")
    )
    assert sorted(outcomes) == [
        ("0", None, "kept"),
        ("1", 2, "updated"),
        ("2", None, "inserted"),
    ]
    delivery_dir = f"{table.path}/deliveries/version=0"
    assert spark.read.parquet(f"{delivery_dir}/rejected_posts").first().text == "no id"
    assert rows(spark.read.parquet(f"{delivery_dir}/rejected_files")) == [
        (f"file:{input_dir}/bad",)
    ]

    merged = rows(table.read(spark))
    uncommitted = table.read(spark).withColumn("id", F.lit("unfinished"))
    uncommitted.write.parquet(f"{table.path}/posts/version=1")
    (tmp_path / "table/posts/version=1/_SUCCESS").unlink()
    assert rows(table.read(spark)) == merged

    second_merge = table.merge_files(spark, input_dir)
    assert rows(second_merge.filter("outcome = 'kept'").select(*POST_FIELDS)) == merged
    assert rows(table.read(spark)) == merged
