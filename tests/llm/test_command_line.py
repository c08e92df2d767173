from tagstream.llm import __main__ as command_line


def test_writes_report_to_output_path(spark, corpus_dir, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    command_line.main(
        ["contamination_report", "--data", corpus_dir, "--output", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(texts)
