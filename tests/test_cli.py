"""The command-line entry lists and runs queries."""

import os

from reqlens.__main__ import available, main


def test_lists_every_query(capsys):
    main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(available())
    assert {"endpoint_error_rates", "health_status", "hourly_stream_summary"} <= set(listed)


def test_runs_a_query_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "status")
    main(["status_counts", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
