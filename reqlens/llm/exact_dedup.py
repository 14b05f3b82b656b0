"""Exact deduplication with an extendible-hash index on shared files.

The index holds an entry for every document: the 64-bit key, the SHA-256 and
the text itself, with letters A-Z in lower case. A directory over the leading
bits of the keys doubles until no bucket holds more keys than fit. Each bucket
has one owner task, which chains texts of equal key and compares their bytes.

Only texts whose key occurs more than once travel to the owners, and every
task first folds the copies that it holds itself into one row. A text that a
third of all documents share therefore reaches its owner once per task.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import filter_slot, membership_filter, passes, row_key, shared, stored

DIRECTORY_BITS = 12
FOLD_BYTES = 64 << 20
_ENTRY = "doc_id long, row long, row_key long, key long, digest binary, text binary"
_COPIES = "bucket int, key long, digest binary, text binary, copies long, doc_id long, row long"
_GROUP = "digest binary, group_size long, doc_id long, row long"


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *named, texts = batch.columns
        lowered = [(t or b"").lower() for t in texts.cast(pa.binary()).to_pylist()]
        digests = [hashlib.sha256(t).digest() for t in lowered]
        keys = [int.from_bytes(d[:8], "big", signed=True) for d in digests]
        yield pa.RecordBatch.from_arrays(
            [*named, pa.array(keys, pa.int64()), *(pa.array(x, pa.binary()) for x in (digests, lowered))],
            [field.split()[0] for field in _ENTRY.split(", ")],
        )


def split_buckets(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every directory slot, from the number of keys in each slot.

    The directory starts with one bucket. Where a bucket holds more than
    ``capacity`` keys, the next leading bit of the key splits it, down to
    single slots.
    """
    owner = np.zeros(len(counts), np.int32)
    todo, buckets = [(0, len(counts))], 0
    while todo:
        start, end = todo.pop()
        if end - start > 1 and counts[start:end].sum() > capacity:
            middle = (start + end) // 2
            todo += [(middle, end), (start, middle)]
        else:
            owner[start:end] = buckets
            buckets += 1
    return owner


def _directory(keys: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(1 << DIRECTORY_BITS, np.int64)
    slot = F.shiftright("key", 64 - DIRECTORY_BITS) + len(counts) // 2
    for row in keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("keys")).collect():
        counts[row["slot"]] = row["keys"]
    return split_buckets(counts, capacity)


def _later(a: tuple, b: tuple) -> tuple:
    """The row that stays: the larger id, a null id last, and one of the rows that repeat an id."""
    return max(a, b, key=lambda row: (row[0] is not None, row))


def _rows(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in names.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )


def _fold_own_copies(repeated, owner):
    """For each text of a task that may repeat: one row that stands for the task's copies of it."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            wanted = batch.filter(pa.array(passes(repeated.value, batch.column("slot").to_numpy())))
            for key, digest, text, *row in zip(*(c.to_pylist() for c in wanted.columns[:-1]), strict=True):
                row = tuple(row)
                copies = held.setdefault((digest, text), [key, 0, row])
                size += len(text) * (not copies[1])
                copies[1:] = copies[1] + 1, _later(copies[2], row)
            if size > FOLD_BYTES:
                yield _rows(list(_folded(held)), _COPIES)
                held, size = {}, 0
        yield _rows(list(_folded(held)), _COPIES)

    def _folded(held: dict) -> Iterator[tuple]:
        for (digest, text), (key, copies, row) in held.items():
            yield int(owner[(key >> (64 - DIRECTORY_BITS)) + len(owner) // 2]), key, digest, text, copies, *row

    return fold


def _chain_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts, from rows sorted by key."""
    at, chain = None, []
    for batch in batches:
        done = []
        for _, key, digest, text, copies, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != at:
                done += [(d, n, *r) for d, _, n, r in chain]
                at, chain = key, []
            for link in chain:
                if link[1] == text:
                    link[2:] = link[2] + copies, _later(link[3], tuple(row))
                    break
            else:
                chain.append([digest, text, copies, tuple(row)])
        yield _rows(done, _GROUP)
    yield _rows([(d, n, *r) for d, _, n, r in chain], _GROUP)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 50_000) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; of a group, the largest id stays.

    Returns a row for every input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (hex, of the lower-cased UTF-8 text) and
    ``row_key``, a hash of id and text. A null
    text counts as empty. A null id is smaller than any other. Of rows that
    repeat both id and text, one is kept. ``capacity`` is the number of
    repeated keys that a bucket of the index holds before it splits.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(
        id_.alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        row_key(id_, text).alias("row_key"),
        text.alias("text"),
    )
    index = stored(rows.mapInArrow(_index_entries, _ENTRY), "exact-dedup-index")
    repeated = stored(index.groupBy("key").count().filter("count > 1").select("key"), "exact-dedup-keys")
    wanted = shared(docs, membership_filter(repeated.select(filter_slot(F.col("key")).alias("slot"))))
    owner = _directory(repeated, capacity)
    copies = index.select("key", "digest", "text", "doc_id", "row", filter_slot(F.col("key")).alias("slot"))
    groups = (
        copies.mapInArrow(_fold_own_copies(wanted, owner), _COPIES)
        .repartition(int(owner.max()) + 1, "bucket")
        .sortWithinPartitions("key", "digest")
        .mapInArrow(_chain_collisions, _GROUP)
        .select("digest", "group_size", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    )
    alone = F.col("keep_row").isNull()
    return (
        index.drop("text")
        .join(groups, "digest", "left")
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (alone | (F.col("keep_row") == F.col("row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )
    )
