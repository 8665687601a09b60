from lodestat.__main__ import jobs, main


def test_every_job_is_described():
    found = jobs()
    assert "best_year" in found and "run_to_end" not in found and "to_end" not in found
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_run_job_to_parquet(spark, sf001, scratch, capsys):
    assert main(["--list"]) == 0
    assert "best_year" in capsys.readouterr().out
    assert main(["yearly_totals", sf001, "--out", f"{scratch}/totals"]) == 0
    assert spark.read.parquet(f"{scratch}/totals").columns == ["series_id", "year", "total_value", "n_rows"]
