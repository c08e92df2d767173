import json

import pytest

from tagstream import cli
from tagstream.operators.tags import rank_by_count_and_name, tag_counts
from tagstream.sources.commit_log import CommitLog
from tagstream.sources.tables import read_table
from tagstream.sources.topics import FolderTopic
from tagstream.streaming.snapshots import RankedCounts
from tests.support import rows


@pytest.fixture
def tagstream(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run(command):
        cli.main(command.split())
        return capsys.readouterr().out

    return run


def test_generate_publish_and_count(spark, tagstream, tmp_path):
    assert "#sports" in tagstream(f"generate --posts 300 --output {tmp_path}/data")
    stdout = tagstream(
        f"publish {tmp_path}/data/posts --format lines --batch-size 50 --growth 1.5 "
        f"--topic {tmp_path}/topic --output {tmp_path}/sent"
    )
    assert "|300 " in stdout
    counter = RankedCounts(f"{tmp_path}/counts", f"{tmp_path}/checkpoint")
    stdout = tagstream(
        f"count --topic {tmp_path}/topic --start earliest --drain "
        f"--output {counter.output} --checkpoint {counter.checkpoint}"
    )
    assert "sports" in stdout
    posts_df = spark.read.json(f"{tmp_path}/data/posts")
    assert rows(counter.result(spark)) == rows(
        rank_by_count_and_name(tag_counts(posts_df))
    )


def test_verify_accepts_single_json_array_file(tagstream, tmp_path):
    (tmp_path / "posts.json").write_text(
        json.dumps([{"hashtags": ["tech"]}] * 3, indent=2)
    )
    stdout = tagstream(
        f"verify {tmp_path}/posts.json --topic {tmp_path}/t --output {tmp_path}/o"
    )
    assert "The counts agree" in stdout and "|tech   |3 " in stdout


def test_run_writes_job_result(spark, tagstream, odd_dir, tmp_path):
    tagstream(f"run validate_posts --data {odd_dir} --output {tmp_path}/rules")
    assert spark.read.parquet(f"{tmp_path}/rules").count() == 9


@pytest.mark.parametrize(
    ("consumer", "column"),
    [("topic-engagement", "mean_viral_score"), ("receipts", "n_overdue")],
)
def test_follow_passes_all_inputs_to_consumer(
    tagstream, odd_dir, tmp_path, consumer, column
):
    path_args = (
        f"--data {odd_dir} --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    )
    assert column in tagstream(f"follow {consumer} {path_args} --drain")


def test_merge_creates_new_table(tagstream, tmp_path):
    (tmp_path / "posts.json").write_text('[{"id": "1"}, {"id": "2"}, {"id": "1"}]')
    assert "|inserted|2 " in tagstream(
        f"merge {tmp_path}/posts.json --table {tmp_path}/table"
    )


def test_screen_summarizes_rejections(tagstream, odd_dir, tmp_path):
    stdout = tagstream(
        f"screen --topic {odd_dir}/topic_messages.parquet --output {tmp_path}"
    )
    assert "not_json" in stdout


def test_consumer_group_resumes_from_committed_offsets(
    spark, tagstream, odd_dir, tmp_path
):
    FolderTopic(f"{tmp_path}/topic").append(
        read_table(spark, odd_dir, "topic_messages")
    )
    CommitLog(f"{tmp_path}/commits").append(
        read_table(spark, odd_dir, "offset_commits")
    )
    first_stdout, second_stdout = (
        tagstream(
            f"count --topic {tmp_path}/topic --drain --group single_counter "
            f"--commits {tmp_path}/commits "
            f"--output {tmp_path}/out{run} --checkpoint {tmp_path}/checkpoint{run}"
        )
        for run in (1, 2)
    )
    assert "|1   |hot " in first_stdout and second_stdout == ""


def test_group_option_requires_commits_option(tagstream):
    with pytest.raises(SystemExit):
        tagstream("count --topic t --output o --checkpoint c --group ours")
