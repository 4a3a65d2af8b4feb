"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

from logscope.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "noisy_nodes" in out and "stream_late_lines" in out
    assert all(fn.__doc__ for fn in available_jobs().values())


def test_runs_a_job_to_files(spark, sf001, tmp_dir):
    main(["top_failing_components", sf001, "--output", f"{tmp_dir}/out"])
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 10


def test_readme_lists_every_job():
    import pathlib

    readme = (pathlib.Path(__file__).resolve().parents[1] / "README.md").read_text()
    missing = [name for name in available_jobs() if f"- `{name}`:" not in readme]
    assert not missing


def test_converts_a_text_log(spark, tmp_path):
    """The log is made up; it holds a valid line, an empty one and an alert."""
    log = tmp_path / "messages"
    log.write_text("- 1767571200 2026.01.05 n1 Jan 5 01:00:00 n1/n1 kernel: é up\n\nHW_ECC 1 2\n", encoding="utf-8")
    main(["convert_log_file", str(log), "--output", str(tmp_path / "out")])
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.content or "") for r in rows) == ["", "", "é up"]


def test_day_is_a_parameter(spark, sf001, tmp_dir):
    main(["day_report", sf001, "--output", f"{tmp_dir}/out", "--set", "month=Jan", "--set", "day=12"])
    report = spark.read.parquet(f"{tmp_dir}/out")
    assert {r.section for r in report.select("section").distinct().collect()} >= {"root_hosts", "hours", "failures", "sessions"}
