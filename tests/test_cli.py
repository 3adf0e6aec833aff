"""The command-line runner lists jobs and writes a job's result."""

from intentarena.__main__ import available, main
from tests.compare import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "cost_summary_by_model" in out and out == available()


def test_runs_a_job_to_a_folder(spark, scratch):
    assert main(["model_accuracy", data_dir("sf0.01"), "--out", f"{scratch}/acc", "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(f"{scratch}/acc")
    assert back.count() > 0 and "accuracy" in back.columns
