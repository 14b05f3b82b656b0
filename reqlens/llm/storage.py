"""Intermediate tables in the session's shared checkpoint folder, and bounded membership filters."""

import sys
from collections.abc import Callable, Hashable
from types import ModuleType

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.session import new_run_dir

FILTER_BITS = 1 << 26
SMALL = 100_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table of its own in the shared checkpoint folder and read it back.

    Later steps read the table, so a lost executor repeats none of the steps
    before it. The cluster's retention of the checkpoint folder removes it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_: Column, text: Column) -> Column:
    """A hash that tells rows apart by id and text."""
    return F.xxhash64(id_, text)


def with_small(df: DataFrame, table: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join a table that is usually small; up to :data:`SMALL` rows are sent whole to every executor."""
    return df.join(F.broadcast(table) if table.limit(SMALL + 1).count() <= SMALL else table, on, how)


def repeat_rows(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as often as ``copies`` (``row_key``, ``copies``) says, with the columns of ``docs``.

    Rows that agree in id and text count as one row, whose copies add up.
    """
    columns, key, times = docs.columns, f"{id_col}:row_key", f"{id_col}:copies"
    totals = copies.groupBy(F.col("row_key").alias(key)).agg(F.sum("copies").cast("int").alias(times))
    return (
        docs.withColumn(key, row_key(F.col(id_col).cast("long"), F.col(text_col)))
        .dropDuplicates([key])
        .join(totals.filter(F.col(f"`{times}`") > 0), key)
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(f"`{times}`"))))
        .select(*(F.col(f"`{c}`") for c in columns))
    )


def filter_slot(key: Column) -> Column:
    """Bit of a key in a membership filter, from 1 to :data:`FILTER_BITS`."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1


def filter_bits(keys: int) -> int:
    """Bits of a filter that holds ``keys`` keys in five slots each: a power of two, at least 16 for a key.

    Such a filter passes about one of 700 other keys at most. Beyond 2**32 bits it does not grow.
    """
    return min(max(FILTER_BITS, 1 << (16 * keys).bit_length()), 1 << 32)


def membership_filter(slots: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``size`` bits with the slots in the column ``slot`` of ``slots``.

    By default it takes 8 MiB however many keys there are. With very many keys for
    its size it lets more rows through; it never stops a key that it holds.
    """
    rows = (
        slots.select(F.bitmap_bucket_number("slot").alias("bucket"), F.bitmap_bit_position("slot").alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    bits = np.zeros(size // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(bytes(row.bits), np.uint8)
        start = (row.bucket - 1) * 4096
        bits[start : start + len(part)] = part
    return bits


def shared(df: DataFrame, value):
    """A read-only copy of a value of bounded size on every executor; call ``.value`` in a task."""
    return df.sparkSession.sparkContext.broadcast(value)


def passes(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot of :func:`filter_slot` is set."""
    at = np.asarray(slots, np.int64) - 1
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def kept(key: Hashable, make: Callable):
    """The value that ``make`` returns, kept in this Python process for later tasks.

    Tasks receive their functions by value, so a module's own variables begin anew with every task.
    """
    values = vars(sys.modules.setdefault("corpus_values", ModuleType("corpus_values")))
    if key not in values:
        values[key] = make()
    return values[key]
