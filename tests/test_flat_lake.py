"""Flat lakes: files of set names, and an import that a second one leaves as it is."""

import json
import os

import pytest

from reqlens.schema import ENDPOINT_SUMMARIES
from reqlens.sources import zones as Z
from reqlens.sources.flat import import_flat_lake, write_batch_files, write_flat_summaries


def _files(root):
    return {os.path.relpath(os.path.join(at, n), root) for at, _, names in os.walk(root) for n in names}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_import_of_made_up_files(spark, scratch):
    flat, root = os.path.join(scratch, "flat"), os.path.join(scratch, "zones")
    good = json.dumps([{"endpoint": "/a", "status_code": 500}, {"endpoint": "/a", "status_code": 200}])
    # Made-up batch files, one of them deliberately cut short.
    raw = {"b1": good, "b2": "[]", "b3": "", "b4": good[:-4], "b5": '{"endpoint": "/ü"}\n{"status_code": 404}\n'}
    write_batch_files(spark.createDataFrame([(f"logs_{k}.json", v) for k, v in raw.items()], "name string, content string"), f"{flat}/raw")
    rows = [("b1", "/a", 2, 1, 50.0, 14.37), ("b1", "/a", 2, 1, 50.0, 14.37), ("b1", None, 3, 0, 0.0, None)]
    summaries = spark.createDataFrame(rows, ENDPOINT_SUMMARIES)
    write_flat_summaries(summaries, spark.createDataFrame([("b1",), ("b2",), (None,)], "batch_id string"), flat)
    assert _files(flat) >= {"raw/logs_b1.json", "processed/results_b1.json", "processed/results_b2.json"}
    with open(f"{flat}/raw/logs_b5.json", encoding="utf-8") as file:
        assert file.read() == raw["b5"]

    expected = [("raw", "b1", 2, 2, 1), ("raw", "b2", 0, 0, 0), ("raw", "b3", 0, 0, 0), ("raw", "b4", None, None, None)]
    expected += [("raw", "b5", 2, 2, 1), ("processed", "b1", 2, 5, 1), ("processed", "b2", 0, 0, 0)]
    seen = []
    for _ in range(2):
        assert _rows(import_flat_lake(spark, flat, root)) == sorted(expected, key=repr)
        seen.append([_rows(Z.read_raw_logs(spark, root)), _rows(Z.read_summaries(spark, root)), _rows(Z.read_batches(spark, root))])
        seen[-1].append(spark.read.json(f"{root}/processed/_batches").count())
    assert seen[0] == seen[1] and len(seen[0][0]) == 4 and seen[0][2] == [("b1",), ("b2",)] and seen[0][3] == 2
    assert _rows(Z.read_summaries(spark, root)) == sorted(set(rows), key=repr)
    assert [r.batch_id for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["b4"]


def test_a_failed_write_leaves_the_lake_as_it_was(spark, scratch):
    write_batch_files(spark.createDataFrame([("a.json", "old")], "name string, content string"), scratch)
    bad = spark.createDataFrame([("a.json", "new"), ("up/b.json", "x")], "name string, content string")
    with pytest.raises(Exception, match="not a file name"):
        write_batch_files(bad.coalesce(1), scratch)
    with open(f"{scratch}/a.json") as file:
        assert file.read() == "old"
