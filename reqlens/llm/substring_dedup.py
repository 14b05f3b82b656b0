"""Removal of passages that occur earlier in the corpus, by partitioned suffix trees.

Every word starts a suffix of its document, and two suffixes that agree in 20
words are a repeated passage: they hang below a common node of that depth. The
trees are built over few of all suffixes, in three steps:

* Most windows of 20 words occur once. Each window is known by the smallest hash
  of the ten-word runs in it, its anchor. Equal windows have equal anchors, so a
  window whose anchor occurs once is left out.
* The other windows are taken in chunks, which begin at places that the words
  decide, so copies fall into the same chunks. Of equal chunks, the first stands
  for all; every window of the others is a repeat.
* The suffixes that start in the remaining chunks are split by their prefixes into
  groups of about ``GROUP``: the bounds between groups are prefixes as long as it
  takes to part them evenly. A group's subtree is its suffixes in sorted order, cut
  after 20 words, and a run of equal ones is a node of that depth.

Hashes only choose what to compare. Chunks and suffixes are compared by their words.
A task settles the repeats that it holds itself and sends on the first of each, so a
passage that a third of all documents share stays small for its group.
"""

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.storage import filter_bits, membership_filter, passes, row_key, shared, stored
from reqlens.llm.words import blocks, runs_of, split_words

DEPTH, RUN = 20, 10
SPAN = DEPTH - RUN + 1
CHUNK, LONGEST = 16, 4096
GROUP = 500_000
HELD = 3_000_000
SHIFTS = 0, 8, 16, 24, 32
_FIRST_SHIFT, _OTHER_SHIFTS = np.uint64(SHIFTS[0]), np.array(SHIFTS[1:], np.uint64)[:, None]
_PIECES = "array<struct<start:int,size:int>>"
_READ = (
    "row long, doc_id long, row_key long, n_words long, kept_sha256 string, text binary, "
    f"repeats {_PIECES}, chunks {_PIECES}"
)
_PLACED = "row long, doc_id long, start int, size int, words binary"


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _over_span(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of every ``SPAN`` consecutive values."""
    width = 1
    while 2 * width <= SPAN:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = SPAN - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(runs: np.ndarray) -> np.ndarray:
    """The anchor of every window, from the hashes of a document's ten-word runs."""
    return _over_span(np.minimum, runs) if len(runs) >= SPAN else runs[:0]


def _anchor_runs(runs: np.ndarray) -> np.ndarray:
    """The runs that are the anchor of a window, once for each place where they stand."""
    anchors = _anchors(runs)
    if not len(anchors):
        return anchors
    edge = np.zeros(SPAN - 1, np.uint64)
    return runs[_over_span(np.maximum, np.concatenate([edge, anchors, edge])) == runs]


def _anchors_of(hashes: np.ndarray) -> np.ndarray:
    return _anchor_runs(runs_of(hashes, RUN))


def _nodes_below(repeated):
    """Hashes of the windows whose anchor passes the filter."""
    return lambda hashes: runs_of(hashes, DEPTH)[_may_repeat(repeated.value, _anchors(runs_of(hashes, RUN)))]


def _count(keys_of: Callable[[np.ndarray], np.ndarray]):
    """Keys that a task finds in the word hashes of its texts, and whether each occurs more than once there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            columns = [pa.array(keys.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int32))]
            return pa.RecordBatch.from_arrays(columns, ["key", "times"])

        for batch in batches:
            texts = _texts(batch.column(0))
            for block in blocks(texts):
                words = split_words(texts[block])
                for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                    held.append(keys_of(words.hashes[start:end]))
                    size += len(held[-1])
            if size > HELD:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return count


def _repeated(texts: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]):
    """A filter on every executor that passes all keys which occur more than once in ``texts``, and few others."""
    counts = texts.mapInArrow(_count(keys_of), "key long, times int").groupBy("key").agg(F.sum("times").alias("times"))
    repeated = stored(counts.filter("times > 1").select("key"), "substring-dedup-repeated")
    size = filter_bits(repeated.count())
    slots = F.array(*(F.shiftrightunsigned("key", s).bitwiseAND(F.lit(size - 1)) + 1 for s in SHIFTS))
    return shared(texts, membership_filter(repeated.select(F.explode(slots).alias("slot")), size))


def _may_repeat(repeated: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether all slots of each key are set in the filter."""
    last = np.uint64(8 * len(repeated) - 1)
    held = passes(repeated, (keys >> _FIRST_SHIFT & last).astype(np.int64) + 1)
    rest = keys[held] >> _OTHER_SHIFTS & last
    held[held] = passes(repeated, rest.astype(np.int64) + 1).all(axis=0)
    return held


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _firsts(words: list[bytes], *place: np.ndarray) -> np.ndarray:
    """Whether each entry is the first one with its words, by the given order."""
    first, seen = np.zeros(len(words), bool), set()
    for at in np.lexsort(place[::-1]).tolist():
        if words[at] not in seen:
            seen.add(words[at])
            first[at] = True
    return first


def _order(doc_ids: list[int | None]) -> np.ndarray:
    return np.array([-(2**63) if i is None else i for i in doc_ids], np.int64)


def _chunks(hashes: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each chunk that holds a window with a repeated anchor."""
    anchors = _anchors(runs_of(hashes, RUN))
    held = np.flatnonzero(_may_repeat(repeated, anchors))
    if not len(held):
        return held, held
    cuts = hashes[: len(anchors)] % np.uint64(CHUNK) == 0
    cuts[::LONGEST] = True
    edges = np.append(np.flatnonzero(cuts), len(anchors))
    held = np.unique(np.searchsorted(edges, held, "right") - 1)
    return edges[held], edges[held + 1] - edges[held]


def _read_chunks(repeated):
    """Documents with the chunks that may repeat: those settled here, and those to compare with other tasks'."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chunks, size = [], [], 0

        def flush() -> pa.RecordBatch:
            counts = np.array([len(h[-1]) for h in held])
            starts, sizes = (np.concatenate([h[k] for h in held]) for k in (-2, -1))
            first = _firsts(chunks, np.repeat(_order([h[1] for h in held]), counts), np.repeat([h[0] for h in held], counts), starts)
            columns = [pa.array(c, k) for c, k in zip(zip(*(h[:6] for h in held), strict=True), _KINDS, strict=True)]
            for part in (~first, first):
                edges = np.concatenate([[0], np.cumsum(part)])[np.concatenate([[0], np.cumsum(counts)])]
                pieces = [pa.array(x[part].astype(np.int32)) for x in (starts, sizes)]
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(pieces, ["start", "size"])))
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _READ.split(", ")])

        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True))
            texts = _texts(batch.column(3))
            for block in blocks(texts):
                words = split_words(texts[block])
                for row, text, start, end in zip(rows[block], texts[block], words.bounds[:-1], words.bounds[1:], strict=True):
                    starts, sizes = _chunks(words.hashes[start:end], repeated.value)
                    parts = text.split()
                    chunks += [b" ".join(parts[a : a + n + DEPTH - 1]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                    digest = None if len(starts) else _digest(parts)
                    packed = zlib.compress(text, 1) if len(starts) else None
                    held.append((*row, int(end - start), digest, packed, starts, sizes))
                    size += int(sizes.sum()) + len(text) // 16 * bool(len(starts)) + 1
                if size > HELD:
                    yield flush()
                    held, chunks, size = [], [], 0
        if held:
            yield flush()

    return read


_KINDS = [pa.int64()] * 4 + [pa.string(), pa.binary()]


def _placed(row: list, doc_id: list, start: list, size: list, words: list) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    columns = [pa.array(c, k) for c, k in zip((row, doc_id, start, size, words), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "start", "size", "words"])


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of the documents with its words."""
    for batch in batches:
        found, size = [], 0
        for row, doc_id, text, chunks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts = zlib.decompress(text).split()
            for chunk in chunks:
                start, n = chunk["start"], chunk["size"]
                found.append((row, doc_id, start, n, b" ".join(parts[start : start + n + DEPTH - 1])))
                size += n + DEPTH
            if size > HELD:
                yield _placed(*zip(*found, strict=True))
                found, size = [], 0
        if found:
            yield _placed(*zip(*found, strict=True))


def _suffixes(repeated):
    """Suffixes of the chunks that may repeat, cut at the tree's depth; without words, those that this task settled."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []

        def flush() -> pa.RecordBatch:
            row, doc_id, start, size, words = zip(*found, strict=True)
            first = _firsts(words, _order(doc_id), np.array(row), np.array(start))
            return _placed(row, doc_id, start, size, [w if f else None for w, f in zip(words, first.tolist(), strict=True)])

        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True))
            texts = _texts(batch.column(3))
            for block in blocks(texts):
                words = split_words(texts[block])
                for (row, doc_id, start), text, a, b in zip(rows[block], texts[block], words.bounds[:-1], words.bounds[1:], strict=True):
                    at = np.flatnonzero(_may_repeat(repeated.value, runs_of(words.hashes[a:b], DEPTH))).tolist()
                    parts = text.split() if at else []
                    found += [(row, doc_id, start + k, 1, b" ".join(parts[k : k + DEPTH])) for k in at]
                    if len(found) > HELD // 10:
                        yield flush()
                        found.clear()
        if found:
            yield flush()

    return read


def _first_of_words() -> Column:
    """Whether a row is the first one with its words, by its place in the corpus."""
    place = Window.partitionBy("words").orderBy(F.col("doc_id").asc_nulls_first(), "row", "start")
    return F.row_number().over(place) == 1


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = []
        for doc, key, total, text, here, later in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            change = np.zeros(total + 1, np.int64)
            for piece in (*here, *(later or ())):
                change[piece["start"]] += 1
                change[piece["start"] + piece["size"] + DEPTH - 1] -= 1
            covered = np.cumsum(change)[:-1] > 0
            kept = [word for word, gone in zip(zlib.decompress(text).split(), covered.tolist(), strict=True) if not gone]
            done.append((doc, key, total, int(covered.sum()), _digest(kept), b" ".join(kept).decode()))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        columns = zip(*done, strict=True) if done else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["doc_id", "row_key", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a repeated window of 20 words covers, except where the window occurs first.

    Words stand between ASCII white space and are compared as they are. A
    window's first occurrence is the one in the document with the smallest id (a
    null id first), and the earliest within it; documents that repeat an id
    follow each other. Windows are judged on the input, not on what is left.

    Returns a row for every input row: ``doc_id``, ``row_key`` (hash of id and
    text), ``n_words``, ``n_removed``, ``kept_sha256`` (hex, of the kept words
    joined by one space) and ``kept_text``: those words, or null where the whole
    text stays.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), id_.alias("doc_id"), row_key(id_, text).alias("row_key"), text.alias("text")
    )
    anchors = _repeated(rows.select("text"), _anchors_of)
    read = stored(rows.mapInArrow(_read_chunks(anchors), _READ), "substring-dedup-chunks")
    sent = read.filter(F.size("chunks") > 0).select("row", "doc_id", "text", "chunks").mapInArrow(_chunk_words, _PLACED)
    chunks = stored(
        sent.withColumn("first", _first_of_words()).select("row", "doc_id", "start", "size", F.when(F.col("first"), F.col("words")).alias("words")),
        "substring-dedup-distinct-chunks",
    )
    distinct = chunks.filter("words is not null")
    nodes = _repeated(distinct.select("words"), _nodes_below(anchors))
    suffixes = stored(distinct.select("row", "doc_id", "start", "words").mapInArrow(_suffixes(nodes), _PLACED), "substring-dedup-suffixes")
    leaves = suffixes.filter("words is not null")
    groups = leaves.count() // GROUP + 1
    below = leaves.repartitionByRange(groups, "words").withColumn("first", _first_of_words()).filter("not first")
    later = (
        chunks.filter("words is null")
        .select("row", "start", "size")
        .unionByName(suffixes.filter("words is null").select("row", "start", "size"))
        .unionByName(below.select("row", "start", "size"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "size")).alias("later"))
    )
    changed = (
        read.filter("text is not null")
        .join(later, "row", "left")
        .select("doc_id", "row_key", "n_words", "text", "repeats", "later")
        .mapInArrow(
            _remove,
            "doc_id long, row_key long, n_words long, n_removed long, kept_sha256 string, kept_text string",
        )
    )
    whole = read.filter("text is null").select(
        "doc_id", "row_key", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", F.lit(None).cast("string").alias("kept_text")
    )
    return whole.unionByName(changed)
