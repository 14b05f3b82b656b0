"""The path from the topic to alerts: any split into triggers and any replay gives the same ledger."""

import os

import pytest

from reqlens.plans import jobs as J
from reqlens.operators import reports as R
from reqlens.schema import LOG_FIELDS
from reqlens.sources.tables import log_messages
from reqlens.sources.zones import read_raw_logs, read_summaries, zone
from reqlens.streaming import alert_path as P
from reqlens.streaming.jobs import quarantined_messages
from reqlens.streaming.sources import message_stream


@pytest.fixture
def topic(spark, data_root, scratch):
    """A few hours of the topic as five files, every hour in several of them."""
    path = os.path.join(scratch, "topic")
    messages = log_messages(spark, os.path.join(data_root, "sf0.001")).filter("offset < 60")
    messages.repartition(5, "offset").write.parquet(path)
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_split_and_replay_change_nothing(spark, topic, scratch):
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    once = P.topic_to_alerts(message_stream(spark, path=topic), whole, zone(whole, "checkpoint"))
    split = message_stream(spark, path=topic, max_files_per_trigger=2)
    rows = _rows(P.topic_to_alerts(split, parts, zone(parts, "checkpoint")))
    assert rows == _rows(once) and sum(r[1] + r[2] for r in rows) == spark.read.parquet(topic).count()
    # A trigger that is stored again, as after a crash before its commit, replaces what it stored.
    again = spark.read.parquet(topic).filter("offset < 0")
    last = P.ledger(spark, parts).agg({"trigger": "max"}).first()[0]
    P._store_trigger(again, parts, last + 1)
    P._store_trigger(again, parts, last + 1)
    assert _rows(P.ledger(spark, parts).drop("trigger")) == rows

    for root in (whole, parts):
        landed = read_raw_logs(spark, root)
        assert landed.count() == sum(r[1] for r in rows)
        assert _rows(R.endpoint_batch_summary(landed)) == _rows(read_summaries(spark, root))
        assert quarantined_messages(spark, root).count() == sum(r[2] for r in rows)
        assert P.current_alerts(spark, root).count() == sum(r[3] for r in rows)
        reports = J.analytics_reports(R.api_logs(landed.select("batch_id", *LOG_FIELDS)))
        for name, report in reports.items():
            assert _rows(spark.read.parquet(zone(root, f"analytics/{name}"))) == _rows(report), name
