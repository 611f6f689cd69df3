import os

from tablekit.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_revenue" in listed and "actor_pagerank" in listed and listed == sorted(available_jobs())


def test_runs_a_job_to_parquet(spark, small_tables, scratch):
    target = os.path.join(scratch, "out")
    assert main(["people_flag_mismatch", small_tables, "--output", target]) == 0
    assert spark.read.parquet(target).columns == ["name", "age", "over_30"]


def test_unknown_job_is_an_argument_error(capsys):
    import pytest

    with pytest.raises(SystemExit) as stop:
        main(["no_such_job", "/nowhere"])
    assert stop.value.code == 2
    assert "give a job name" in capsys.readouterr().err


def test_shows_rows(spark, small_tables, capsys):
    assert main(["units_band_counts", small_tables, "--show", "4"]) == 0
    out = capsys.readouterr().out
    assert "Desconocido" in out and "band" in out
