"""The parts of the URL tree where errors gather, by hierarchical heavy hitters.

A part is heavy if it has a share of all errors that no heavier part below it explains.
A heavy part has at least that share of errors in all, and at one depth of the tree few
parts can: with a share of 2%, at most 50. So the log is first reduced to those
candidates by ordinary counting. Only they are then judged, from the longest to the
shortest, each without the errors of the parts already found below it.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.functions import is_error

# Tasks receive the judgement with its code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_PERCENT = 2


def url_parts(path: Column) -> Column:
    """The empty text, each beginning of a path that ends just before a slash, and the path itself."""
    names = F.split(path, "/", -1)
    beginnings = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), beginnings))


def judge(parts: pd.DataFrame) -> pd.DataFrame:
    """Heavy parts among candidates, which hold every part above them too."""
    explained = dict.fromkeys(parts["url_part"], 0)
    rows = []
    for part in sorted(parts.itertuples(index=False), key=lambda p: -len(p.url_part)):
        own = part.error_count - explained[part.url_part]
        heavy = own > 0 and own * 100 >= LEAST_PERCENT * part.all_errors
        if heavy:
            rows.append((part.url_part, part.total_requests, part.error_count, own))
        if part.url_part:
            above = part.url_part.rpartition("/")[0]
            explained[above] += part.error_count if heavy else explained[part.url_part]
    return pd.DataFrame(rows, columns=["url_part", "total_requests", "error_count", "own_error_count"])


def failing_url_parts(requests: DataFrame) -> DataFrame:
    """Parts of the URL tree with at least 2% of all errors that no longer part explains.

    Returns ``url_part``, ``total_requests`` and ``error_count`` of all paths under it, and
    ``own_error_count``, without those of the longer parts returned.
    """
    paths = (
        requests.filter("endpoint is not null")
        .groupBy(F.substring_index("endpoint", "?", 1).alias("path"))
        .agg(F.count("*").alias("n"), F.count_if(is_error("status_code")).alias("errors"))
    )
    parts = paths.select(F.explode(url_parts(F.col("path"))).alias("url_part"), "n", "errors")
    parts = parts.groupBy("url_part").agg(F.sum("n").alias("total_requests"), F.sum("errors").alias("error_count"))
    # Every path lies under the empty part, so its errors are all errors.
    every = parts.filter("url_part = ''").select(F.col("error_count").alias("all_errors"))
    candidates = parts.join(F.broadcast(every)).filter(F.col("error_count") * 100 >= F.col("all_errors") * LEAST_PERCENT)
    candidates = candidates.filter("error_count > 0")
    return candidates.groupBy().applyInPandas(
        judge, "url_part string, total_requests long, error_count long, own_error_count long"
    )
