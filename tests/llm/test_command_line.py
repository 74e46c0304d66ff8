"""Tests for running a corpus job by name from the command line."""

from sparkroster.llm import __main__ as command_line
from tests.llm.support import make_documents, write_corpus
from tests.support.compare import assert_rows_equal


def test_writes_report_under_job_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_corpus(tmp_path, make_documents(["MIT License"]))
    command_line.main(["license_findings", data_dir, str(tmp_path / "out")])
    report_df = spark.read.parquet(str(tmp_path / "out" / "license_findings.parquet"))
    assert_rows_equal(report_df.select("doc_id", "labels"), [(0, "mit")])
