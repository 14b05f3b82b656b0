"""Near-duplicate detection with MinHash signatures and connected components.

Each document is the set of its distinct five-word shingles. Documents with
equal sets form one node. A node's signature holds the minima of many universal
hash functions over its set; bands of three minima put similar nodes into common
buckets. The nodes of a bucket are compared with two pivots, on their full sets,
and links are joined into components.

A bucket can then still hold nodes outside its main component. These strays visit
all other nodes of the bucket, in blocks of bounded size, and are compared with
them on full sets too. So groups of thousands of copies need about two comparisons
a copy, and no link is given up for the size of a group.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.components import connected_components
from reqlens.llm.storage import filter_slot, membership_filter, passes, row_key, shared, stored
from reqlens.llm.words import Words, blocks, mix, split_words

WORDS = 5
BANDS, ROWS = 24, 3
MINIMA = BANDS * ROWS
BLOCK = 1024
_random = np.random.default_rng(7)
_MIXERS = _random.integers(0, 2**63, WORDS + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, MINIMA, dtype=np.uint64)
_SKETCH = "doc_id long, row_key long, n_shingles long, node binary, bands array<long>"


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than five words has one shingle, or none."""
    h = words.hashes
    rolled = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled += h[k : k + len(rolled)] * _MIXERS[k]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= WORDS:
            sets.append(np.unique(rolled[start : end - WORDS + 1]))
        elif end > start:
            short = (h[start:end] * _MIXERS[: end - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short]) + _MIXERS[-1] * np.array([end - start], np.uint64)))
        else:
            sets.append(h[:0])
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of every hash function over each set; no set is empty."""
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    items = np.concatenate(sets)
    out = np.empty((len(sets), MINIMA), np.uint64)
    hashed = np.empty_like(items)
    for k in range(MINIMA):
        np.multiply(items, _FACTORS[k], out=hashed)
        hashed += _OFFSETS[k]
        out[:, k] = np.minimum.reduceat(hashed, firsts)
    return out


def _nodes(sets: list[np.ndarray]) -> list[bytes]:
    """128-bit names of sets, the same for equal sets."""
    return [
        np.array([s.sum(dtype=np.uint64), mix(s ^ _MIXERS[0]).sum(dtype=np.uint64)]).tobytes()
        for s in sets
    ]


def _lowered(texts: pa.Array) -> list[bytes]:
    return [(t or b"").lower() for t in texts.cast(pa.binary()).to_pylist()]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _lowered(batch.column(2))
        for block in blocks(texts):
            sets = shingle_sets(split_words(texts[block]))
            full = [s for s in sets if len(s)]
            nodes, bands = iter(()), iter(())
            if full:
                signatures = _signatures(full)
                keys = signatures.reshape(-1, BANDS, ROWS) * _MIXERS[:ROWS]
                keys = mix(keys.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                nodes, bands = iter(_nodes(full)), iter(keys.view(np.int64))
            has = [bool(len(s)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[block],
                    batch.column(1)[block],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([next(nodes) if x else None for x in has], pa.binary()),
                    pa.array([next(bands) if x else None for x in has], pa.list_(pa.int64())),
                ],
                ["doc_id", "row_key", "n_shingles", "node", "bands"],
            )


def _wanted_sets(wanted):
    """Full shingle sets of the documents that a filter lets through."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _lowered(batch.filter(pa.array(passes(wanted.value, batch.column(1).to_numpy()))).column(0))
            for block in blocks(texts):
                sets = [s for s in shingle_sets(split_words(texts[block])) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["node", "shingles"],
                )

    return read


def _id_slot(column: str):
    return filter_slot(F.coalesce(F.col(column), F.lit(-(2**63))))


def _similar(common, both, percent: int):
    return 100 * common >= percent * (both - common)


def _visit(percent: int):
    """Links between strays and the nodes of a block, at most one for two components.

    Reads rows (bucket, block, visits, node, component, shingles) sorted by the
    first three: a block's own nodes come first, then the strays, one by one.
    """

    def links(own: list[tuple], visitors: Iterator[tuple]) -> Iterator[tuple[bytes, bytes]]:
        sizes = np.array([len(row[5]) for row in own])
        shingles, owners = np.concatenate([row[5] for row in own]), np.repeat(np.arange(len(own)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        joined: dict[bytes, bytes] = {}

        def root(component: bytes) -> bytes:
            while component in joined:
                component = joined[component]
            return component

        for _, _, _, node, component, visitor in visitors:
            low, high = np.searchsorted(shingles, visitor), np.searchsorted(shingles, visitor, "right")
            counts = high - low
            hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(owners[hits], minlength=len(own))
            for at in np.flatnonzero(_similar(common, sizes + len(visitor), percent)):
                one, other = root(component), root(own[at][4])
                if one != other:
                    joined[one] = other
                    yield node, own[at][3]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                flat, edges = batch.column(5).values.to_numpy(), batch.column(5).offsets.to_numpy()
                named = zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True)
                yield from ((*row, flat[a:b]) for row, a, b in zip(named, edges[:-1], edges[1:], strict=True))

        own, at = [], None
        for (bucket, block, visits), group in groupby(rows(), key=lambda row: row[:3]):
            if not visits:
                own, at = list(group), (bucket, block)
            elif at == (bucket, block) and (found := list(links(own, group))):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found, strict=True)], ["a", "b"])

    return visit


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75
) -> DataFrame:
    """Link documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns a row for every input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (the smallest id that links reach), ``kept`` (the id
    equals the component's), ``row_key``, a hash of id and text, and
    ``component_key``, which tells components apart whatever their ids. Words are
    runs of bytes other than ASCII white space, with A-Z in lower case. A text of fewer than five words is one
    shingle; a null text or one without words has none and links with nothing.
    Rows without an id never lend a component their id.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(id_.alias("doc_id"), row_key(id_, text).alias("row_key"), text.alias("text"))
    sketches = stored(rows.mapInArrow(_sketches, _SKETCH), "near-dedup-sketches")
    nodes = sketches.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sketch = sketches.filter("node is not null").select("node", "bands").dropDuplicates(["node"])
    members = stored(sketch.select("node", F.explode("bands").alias("bucket")), "near-dedup-buckets")
    pivots = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    members = stored(members.join(pivots, "bucket"), "near-dedup-members")
    pairs = members.select(F.explode(F.array("low", "high")).alias("a"), F.col("node").alias("b")).filter("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    met = stored(members.select("node").distinct().join(nodes, "node"), "near-dedup-met")
    wanted = shared(docs, membership_filter(met.select(_id_slot("doc_id").alias("slot"))))
    sets = rows.select("text", _id_slot("doc_id").alias("slot")).mapInArrow(
        _wanted_sets(wanted), "node binary, shingles array<long>"
    )
    sets = stored(sets.dropDuplicates(["node"]).join(met.select("node"), "node", "left_semi"), "near-dedup-sets")

    common = F.size(F.array_intersect("left", "right"))
    links = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("both"))
        .filter(_similar(F.col("common"), F.col("both"), percent))
        .select("a", "b")
    )
    links = stored(links, "near-dedup-links")
    parts = connected_components(links)
    placed = members.join(parts, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = (
        placed.groupBy("bucket")
        .agg(
            F.mode("component", True).alias("main"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("nodes"),
        )
        .filter("low <> high and size > 2")
        .dropDuplicates(["size", "nodes"])
        .select("bucket", "main", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    placed = placed.join(mixed, "bucket")
    own = placed.withColumns({"block": F.pmod(F.xxhash64("node"), "blocks").cast("int"), "visits": F.lit(False)})
    strays = placed.filter("component <> main").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("visits")
    )
    more = (
        own.unionByName(strays)
        .join(sets, "node")
        .select("bucket", "block", "visits", "node", "component", "shingles")
        .repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block", "visits")
        .mapInArrow(_visit(percent), "a binary, b binary")
    )
    more = stored(more, "near-dedup-links")
    parts = connected_components(links.unionByName(more))
    named = (
        nodes.join(parts, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(F.min("doc_id").alias("component_id"))
    )
    named = nodes.join(parts, "node", "left").select("node", F.coalesce("component", "node").alias("component")).join(
        named, "component"
    )
    return (
        sketches.select("doc_id", "row_key", "n_shingles", "node")
        .join(named.select("node", "component", "component_id"), "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
            "row_key",
            F.coalesce("component", F.col("row_key").cast("string").cast("binary")).alias("component_key"),
        )
        .select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
