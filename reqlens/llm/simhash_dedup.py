"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion variants.

Two fingerprints that differ in at most four bits, cut into three segments, agree in
one segment but for one bit at most. So each fingerprint is indexed under variants
of its segments in which one bit is a wildcard, and two fingerprints that belong
together meet under an equal variant. Each meeting is then verified on all bits.

Equal fingerprints are merged before they are indexed. Under a variant, a fingerprint
that has been linked is compared only with those not linked yet, so a group of near
copies takes about one comparison for each of them rather than one for each pair.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reqlens.llm.components import connected_components
from reqlens.llm.storage import row_key, stored

WORDS, SEED = 4, 42
DISTANCE = 4
# First bit and length of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
FEW = 16
_CHUNK = 1 << 16
_spaces = re.compile(rb"[ \t-\r]+")


def fingerprint(text: bytes) -> int:
    """SimHash of a text's shingles of four words, repeats included; 0 without words.

    A bit is set if more than half of the shingles' hashes have it set.
    """
    text = _spaces.sub(b" ", text.lower()).strip(b" ")
    if not text:
        return 0
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(text)]])
    ends = ends[min(WORDS, len(ends)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        edges = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist(), strict=False)
        hashes = np.array([xxh64_intdigest(text[a:b], SEED) for a, b in edges], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(t or b"") for t in batch.column(2).cast(pa.binary()).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(marks.view(np.int64))], ["doc_id", "row_key", "mark"])


def deletion_variants(mark: Column) -> Column:
    """One number for each segment of a fingerprint and each of its bits as a wildcard."""
    variants = []
    for start, length in SEGMENTS:
        segment = F.shiftrightunsigned(mark, start).bitwiseAND((1 << length) - 1)
        # The wildcard's place goes above the segment, so variants of different places never meet.
        variants += [
            segment.bitwiseAND(F.lit(~(1 << bit))) + F.lit((start + bit) << 22).cast("long") for bit in range(length)
        ]
    return F.array(*variants)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= DISTANCE


def links_of_group(marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of a group exactly as all their close pairs would."""
    waiting = marks
    reached = []
    while len(waiting) or reached:
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        mark = reached.pop()
        near = _near(waiting, mark)
        if near.any():
            found, waiting = waiting[near], waiting[~near]
            reached.extend(found)
            yield np.full(len(found), mark), found


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each variant, from rows (variant, mark) sorted by variant."""

    def found(variants: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        edges = np.flatnonzero(np.diff(variants, prepend=variants[0] - 1, append=variants[-1] + 1))
        sizes = np.diff(edges)
        for group in np.flatnonzero(sizes > FEW):
            yield from links_of_group(marks[edges[group] : edges[group + 1]])
        # All small groups at once: each fingerprint with the one some places after it.
        small = np.repeat(sizes <= FEW, sizes)
        variants, marks = variants[small], marks[small]
        for step in range(1, min(FEW, len(marks))):
            pairs = (variants[step:] == variants[:-step]) & _near(marks[step:], marks[:-step])
            yield marks[:-step][pairs], marks[step:][pairs]

    rest = np.zeros((2, 0), np.int64)
    for batch in batches:
        rest = np.concatenate([rest, [c.to_numpy() for c in batch.columns]], axis=1)
        # The last variant may go on in the next batch.
        whole = np.searchsorted(rest[0], rest[0][-1]) if rest.shape[1] else 0
        if whole:
            yield from _pairs(found(rest[0][:whole], rest[1][:whole]))
            rest = rest[:, whole:]
    if rest.shape[1]:
        yield from _pairs(found(*rest))


def _pairs(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    sides = list(found)
    if sides:
        a, b = (np.concatenate(side) for side in zip(*sides, strict=True))
        both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose SimHash fingerprints differ in at most four bits.

    Returns a row for every input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits), ``component_id`` (the smallest id that links reach, its own included) and
    ``row_key``, a hash of id and text. Words are runs of bytes other than ASCII white
    space, with A-Z in lower case. A text of fewer than four words is one shingle. A null
    text and one without words have fingerprint zero, which links like any other. Rows
    without an id never lend a component their id.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(id_.alias("doc_id"), row_key(id_, text).alias("row_key"), text.alias("text"))
    marked = stored(rows.mapInArrow(_fingerprints, "doc_id long, row_key long, mark long"), "simhash-fingerprints")
    marks = stored(marked.groupBy("mark").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    links = (
        marks.select(F.explode(deletion_variants(F.col("mark"))).alias("variant"), "mark")
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(_links, "a long, b long")
    )
    placed = marks.join(connected_components(links).withColumnRenamed("node", "mark"), "mark", "left")
    placed = placed.select("mark", "first", F.coalesce("component", "mark").alias("component"))
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(named, "component").select("mark", "component_id")
    return marked.join(named, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id", "row_key"
    )
