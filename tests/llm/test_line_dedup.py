import duckdb
import pytest
from pyspark.sql import functions as F

from tagstream.llm import jobs, sorted_runs
from tagstream.llm.line_dedup import remove_common_lines
from tagstream.llm.sorted_runs import SortedRuns
from tagstream.session import default_settings
from tests.llm.corpora import collect_by_id, documents, table
from tests.support import get_physical_plan, rows

LINE = "A line that is exactly forty points: é😀."


def hashes(spark, hash_range, doc_id):
    doc_key = F.struct(
        F.lit(doc_id).cast("long").alias("id"), F.lit(0).cast("long").alias("digest")
    )
    return spark.range(hash_range.start, hash_range.stop).select(
        F.col("id").cast("string").cast("binary").alias("hash"), doc_key.alias("doc")
    )


def test_report_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = sorted(conn.sql(jobs.COMMON_LINE_REPORT_SQL).fetchall())
    assert rows(jobs.common_line_report(spark, corpus_dir)) == expected
    assert sum(row[2] for row in expected) > 100


@pytest.mark.parametrize(("n_batches", "fan_in"), [(1, 2), (6, 2)])
def test_removes_lines_meeting_thresholds_except_in_owner_document(
    spark, n_batches, fan_in
):
    short_line = LINE[1:]
    rare_line = f"{LINE} but in only four documents"
    texts = [
        f"{LINE}\n{short_line}\n{rare_line}\n{rare_line}",
        f" \t{LINE.replace('line', 'LINE')}\r\n{short_line}\n{rare_line}",
        f"{short_line}\n{LINE}\n\n{LINE}\n{rare_line}\n",
        LINE,
        f"{LINE}\n{short_line}\n{LINE}\n{rare_line}",
        f"{LINE.replace('é', 'É')}\n{short_line}",
        None,
    ]
    cleaned_df = remove_common_lines(
        documents(spark, texts), n_batches=n_batches, fan_in=fan_in
    )
    assert len(LINE) == 40 and collect_by_id(
        cleaned_df, "text", "n_lines", "n_dropped"
    ) == {
        0: (f"{short_line}\n{rare_line}\n{rare_line}", 4, 1),
        1: (f"{short_line}\n{rare_line}", 3, 1),
        2: (f"{short_line}\n\n{rare_line}\n", 6, 2),
        3: ("", 1, 1),
        4: (texts[4], 4, 0),
        5: (texts[5], 2, 0),
        6: (None, 1, 0),
    }


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    other_line = f"{LINE} again"
    docs = table(
        spark,
        "documents",
        [(None, LINE), (-5, LINE), (-5, LINE), (7, other_line), (7, other_line)],
    )
    cleaned_rows = (
        remove_common_lines(docs, min_docs=2).select("doc_id", "n_dropped").collect()
    )
    assert sorted(map(tuple, cleaned_rows), key=str) == [
        (-5, 0),
        (-5, 0),
        (7, 0),
        (7, 0),
        (None, 1),
    ]


def test_sorted_runs_are_compacted_and_resumable(spark, tmp_path):
    def open_runs():
        return SortedRuns(spark, str(tmp_path / "it's here"), n_buckets=3, fan_in=2)

    for batch_no in range(3):
        added_df = open_runs().add(
            batch_no, hashes(spark, range(10 * batch_no + 10), batch_no)
        )
        assert (
            sorted(int(row.hash) // 10 for row in added_df.collect()) == [batch_no] * 10
        )
    assert open_runs().add(2, hashes(spark, range(99), 2)).count() == 10
    assert open_runs().live_runs(7) == [range(4), range(4, 6), range(6, 7)]
    owners = {int(row.hash): row.owner.id for row in open_runs().entries(3).collect()}
    assert owners == {hash_value: hash_value // 10 for hash_value in range(30)}
    assert len(list(tmp_path.glob("*/*/batches=0-2/*.parquet"))) == 3
    assert spark.catalog.listTables() == []
    with pytest.raises(FileNotFoundError):
        open_runs().add(4, hashes(spark, range(1), 4))


def test_only_incoming_batch_is_shuffled_and_sorted(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path), n_buckets=4)
    for batch_no in range(2):
        runs.add(batch_no, hashes(spark, range(50 * batch_no + 50), batch_no))
    with default_settings(spark, sorted_runs._SORTED_SCAN_CONF):
        baseline_plan, join_plan = (
            get_physical_plan(runs.unseen(n, hashes(spark, range(9), n)))
            for n in (0, 2)
        )
    assert join_plan.count("SortMergeJoin") == 2
    assert join_plan.count("Exchange") == baseline_plan.count("Exchange")
    assert join_plan.count("Sort [") <= baseline_plan.count("Sort [") + 1
