from shoplens.__main__ import available, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available())
    assert {"below_cost_buyers", "order_stream_ingest", "customer_upsert"} <= listed


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = tmp_path / "out"
    assert main(["product_margin", str(data_root / "sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
