"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers cut the same bytes. Offsets where tokens of both end cut a text into
groups, and every token of the one in a group is linked with every token of the other.

Each pair of token ids has an inverted bitmap of the documents that hold it linked.
Documents are numbered in blocks, so a pair has a small bitmap for each block where it
occurs: a list of numbers if few are set, else plain bits. The bitmaps of different
blocks cover different documents, so the popcount of their union is the sum of their
popcounts, which is the pair's document count. How often a document links a pair beyond
once lies bit by bit in further planes. The pairs' scores then go back to the documents
along the same bitmaps.
"""

import hashlib
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reqlens.llm.packing import ByteLevel
from reqlens.llm.storage import kept, row_key, shared, stored

BLOCK_BYTES = 8 << 20
BLOCK_DOCUMENTS = 1 << 14
KNOWN_BYTES = 64 << 20
# Bits of an id in a pair's number, and of a document's number in its block.
_ID_BITS, _SLOT_BITS = 20, 16
_LONGS = ("block", "doc_id", "row_key", "n_a", "n_b", "n_groups", "pair", "documents")
_arrow = pa.schema(
    [*((name, pa.int64()) for name in _LONGS), ("slot", pa.int32()), ("plane", pa.int32()), ("dense", pa.bool_())]
    + [("groups_sha256", pa.string()), ("bits", pa.binary())]
)
_odd_space = re.compile(r"\s\s|[^\S \n]|^\s|\s$").search
_word_start = re.compile(r"(?<=\S)(?=[ \n]\S)")
_byte_piece = re.compile(r"<0x([0-9A-F]{2})>").fullmatch


def common_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Bounds of the groups of two token lists, from the tokens' lengths, which add up to the same on both sides."""
    i = j = 0
    while i < len(a):
        start, other, ahead = i, j, a[i] - b[j]
        i, j = i + 1, j + 1
        while ahead:
            if ahead < 0:
                ahead, i = ahead + a[i], i + 1
            else:
                ahead, j = ahead - b[j], j + 1
        yield start, i, other, j


def _counted(ids: list[int]) -> Iterable[tuple[int, int]]:
    return Counter(ids).items() if len(ids) > 8 else [(i, 1) for i in ids]


class Aligner:
    """Alignment of words by two tokenizers, remembered from text to text.

    A space or line feed between two other characters begins a token in both
    tokenizers, so what follows it up to the next one can be aligned by itself.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = ByteLevel(byte_level, special=False)
        self.first_bytes = {i: len(t) for t, i in self.first.ranks.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [
            bytes([int(found[1], 16)]) if (found := _byte_piece(name)) else name.replace("▁", " ").encode()
            for name in names
        ]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[str] = []
        self.counts: list[tuple[int, int, int, int]] = []
        self.pairs: list[bytes] = []
        self.times: list[bytes] = []
        self.size = 0

    def learn(self, words: list[str]) -> None:
        """Align words. One that begins with neither a space nor a line feed has a space before it."""
        full = [word if word[0] in " \n" else f" {word}" for word in words]
        # The second tokenizer puts a space first, which is a token of its own before a line feed.
        seconds = self.second.encode([text if text[0] == "\n" else text[1:] for text in full], num_threads=1)
        for word, text, b in zip(words, full, seconds, strict=True):
            self.numbers[word] = len(self.texts)
            self._add(text, self.first.encode(text), b[1:] if text[0] == "\n" else b)

    def _add(self, text: str, a: list[int], b: list[int]) -> None:
        parts = [self.second_bytes[i] for i in b]
        same = b"".join(parts) == text.encode()
        groups, linked = [], {}
        for i, j, k, m in common_groups([self.first_bytes[i] for i in a], list(map(len, parts))) if same else ():
            if j - i == m - k == 1:
                groups.append(f"{a[i]}|{b[k]}")
                pair = a[i] << _ID_BITS | b[k]
                linked[pair] = linked.get(pair, 0) + 1
                continue
            groups.append(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}")
            others = _counted(b[k:m])
            for x, n in _counted(a[i:j]):
                for y, times in others:
                    pair = x << _ID_BITS | y
                    linked[pair] = linked.get(pair, 0) + n * times
        self.texts.append(";".join(groups))
        self.counts.append((len(a), len(b), len(groups), int(not same)))
        self.pairs.append(array("q", linked).tobytes())
        self.times.append(array("q", linked.values()).tobytes())
        self.size += 100 + len(text) + len(self.texts[-1]) + 16 * len(linked)

    def align(self, texts: list[str | None]) -> list[list[int]]:
        """Numbers of the words of each text."""
        found = [split_words(text) if text else [] for text in texts]
        self.learn(list({word for words in found for word in words}.difference(self.numbers)))
        return [list(map(self.numbers.__getitem__, words)) for words in found]


def split_words(text: str) -> list[str]:
    """Parts of a text that both tokenizers encode by themselves."""
    if _odd_space(text):
        return _word_start.split(f" {text}")
    return text.replace("\n", " \n").split(" ")


def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of this process for the contents of two tokenizer files; later tasks go on with its words."""
    return kept(f"aligner-{zlib.crc32(pieces, zlib.crc32(byte_level.encode()))}", lambda: Aligner(byte_level, pieces))


def _batch(**columns) -> pa.RecordBatch:
    """A batch of the table with the given columns; the others are null."""
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _arrow]
    return pa.RecordBatch.from_arrays(arrays, schema=_arrow)


def _bitmaps(block: int, plane: int, pairs: np.ndarray, slots: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Compressed bitmaps of a plane, from its pairs and documents in order."""
    edges = np.flatnonzero(np.diff(pairs, prepend=-1, append=-1))
    counts = np.diff(edges)
    dense = counts * 16 > size
    few = np.repeat(~dense, counts)
    offsets = np.concatenate([[0], np.cumsum(2 * counts[~dense])]).astype(np.int32)
    lists = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(slots[few].astype("<u2"))]
    )
    bits = np.zeros((int(dense.sum()), size), bool)
    bits[np.repeat(np.arange(len(bits)), counts[dense]), slots[~few]] = True
    plain = [row.tobytes() for row in np.packbits(bits, axis=1, bitorder="little")]
    for chosen, data, is_dense in ((~dense, lists, False), (dense, plain, True)):
        named = pairs[edges[:-1][chosen]]
        same = {"block": np.full(len(named), block), "plane": np.full(len(named), plane), "dense": np.full(len(named), is_dense)}
        yield _batch(**same, pair=named, documents=counts[chosen], bits=data)


def _align_block(tool: Aligner, block: int, ids: pa.Array, keys: pa.Array, texts: list[str]) -> Iterator[pa.RecordBatch]:
    if tool.size > KNOWN_BYTES:
        tool.forget()
    words = tool.align(texts)
    bad = {i for i, (*_, wrong) in enumerate(tool.counts) if wrong}
    words = [w if bad.isdisjoint(w) else [] for w in words]
    hashes = [hashlib.sha256(";".join([tool.texts[i] for i in w]).encode()).hexdigest() if w else "" for w in words]
    sizes = np.array([len(w) for w in words])
    slots = np.repeat(np.arange(len(words)), sizes)
    numbers = np.fromiter((i for w in words for i in w), np.int64, len(slots))
    used, numbers = np.unique(numbers, return_inverse=True)
    counts = np.array([tool.counts[i] for i in used], np.int64).reshape(-1, 4)[numbers]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    totals = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts, axis=0)])[edges], axis=0)
    yield _batch(
        block=np.full(len(words), block),
        slot=np.arange(len(words)),
        doc_id=ids,
        row_key=keys,
        n_a=totals[:, 0],
        n_b=totals[:, 1],
        n_groups=totals[:, 2],
        groups_sha256=hashes,
    )
    # Each word once for a document, then each pair once for a document, with the number of its links.
    seen, repeats = np.unique(numbers << _SLOT_BITS | slots, return_counts=True)
    word, slot = seen >> _SLOT_BITS, seen & ((1 << _SLOT_BITS) - 1)
    pairs, times = (np.frombuffer(b"".join([x[i] for i in used]), np.int64) for x in (tool.pairs, tool.times))
    widths = np.array([len(tool.pairs[i]) // 8 for i in used], np.int64)
    firsts = np.cumsum(widths) - widths
    spread = widths[word]
    at = np.repeat(firsts[word] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
    held = pairs[at] << _SLOT_BITS | np.repeat(slot, spread)
    order = np.argsort(held)
    held, links = held[order], (times[at] * np.repeat(repeats, spread))[order]
    first = np.flatnonzero(np.diff(held, prepend=-1))
    if not len(first):
        return
    links, held = np.add.reduceat(links, first), held[first]
    pair, slot = held >> _SLOT_BITS, held & ((1 << _SLOT_BITS) - 1)
    yield from _bitmaps(block, 0, pair, slot, len(words))
    for plane in range(1, int(links.max() - 1).bit_length() + 1):
        chosen = (links - 1) >> (plane - 1) & 1 == 1
        if chosen.any():
            yield from _bitmaps(block, plane, pair[chosen], slot[chosen], len(words))


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size > BLOCK_BYTES or i - start >= BLOCK_DOCUMENTS):
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if texts:
        yield slice(start, len(texts))


def _index(files):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*files.value)
        # The result is stored before it is used, so a repeated task cannot mix its blocks with an earlier one's.
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in _blocks(texts):
                yield from _align_block(tool, block, batch.column(0)[part], batch.column(1)[part], texts[part])
                block += 1

    return index


def _hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's links, from rows (block, plane, dense, bits, documents, best) in order of blocks."""
    names = ["block", "slot", "n_links", "n_best", "count_sum"]
    at, sums = None, np.zeros((0, 3), np.int64)

    def finished() -> pa.RecordBatch:
        slots = np.flatnonzero(sums[:, 0])
        columns = [np.full(len(slots), at or 0, np.int64), slots.astype(np.int32), *sums[slots].T]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    for batch in batches:
        blocks = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
        for start, end in pairwise(edges):
            if at != blocks[start]:
                yield finished()
                at, sums = blocks[start], np.zeros((1 << _SLOT_BITS, 3), np.int64)
            rows = batch.slice(start, end - start)
            plane, dense, documents, best = (rows.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 4, 5))
            weight = 1 << np.maximum(plane.astype(np.int64) - 1, 0)
            values = np.stack([weight, weight * best, weight * documents], axis=1)
            lists = rows.column(3).filter(pa.array(~dense))
            slots = np.frombuffer(b"".join(lists.to_pylist()), "<u2")
            lengths = pc.binary_length(lists).to_numpy() // 2
            np.add.at(sums, slots, np.repeat(values[~dense], lengths, axis=0))
            for bits, value in zip(rows.column(3).filter(pa.array(dense)).to_pylist(), values[dense], strict=True):
                sums[np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))] += value
    yield finished()


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair``, the ``documents`` that link it, all its ``links``, and whether its count is the ``best`` of its first id."""
    weight = F.when(F.col("plane") > 0, F.expr("shiftleft(1L, plane - 1)")).otherwise(F.lit(1))
    counts = index.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("documents"))).alias("documents"),
        F.sum(weight * F.col("documents")).alias("links"),
    )
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", _ID_BITS)))
    return counts.withColumn("best", (F.col("documents") == highest).cast("long"))


def token_pairs(index: DataFrame) -> DataFrame:
    """The linked tokens of both vocabularies: ``first_id``, ``second_id``, ``documents``, ``links`` and ``best``."""
    first, second = F.shiftright("pair", _ID_BITS), F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    counts = pair_counts(index.filter("pair is not null"))
    return counts.select(first.alias("first_id"), second.alias("second_id"), "documents", "links", (F.col("best") == 1).alias("best"))


def index_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    byte_level: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Align every document and store its row together with the inverted bitmaps of its block.

    ``byte_level`` is the path of a byte-level tokenizer file and ``pieces`` that of a
    SentencePiece model, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``. Rows of documents have no ``pair``.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        files = shared(docs, (first, file.read()))
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(id_.alias("doc_id"), row_key(id_, text).alias("row_key"), text.alias("text"))
    return stored(rows.mapInArrow(_index(files), from_arrow_schema(_arrow)), "token-alignment")


def align_documents(index: DataFrame) -> DataFrame:
    """How the tokens of each document are linked, from the result of :func:`index_documents`.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of each tokenizer), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is in the most documents of all with its first token),
    ``count_sum`` (documents of the pair, summed over the links), ``groups_sha256`` (hash of
    the groups' ids, written ``a1,a2|b1;a3|b2,b3``) and ``row_key``, a hash of id and text.

    The text is read with a space before it, and the strings of special tokens are plain
    text. A text that is null or empty, or that a tokenizer cannot give back, has no tokens
    and an empty hash.
    """
    postings = index.filter("pair is not null").select("block", "pair", "plane", "dense", "bits")
    counts = pair_counts(index.filter("pair is not null")).select("pair", "documents", "best")
    sums = (
        postings.join(counts, "pair")
        .select("block", "plane", "dense", "bits", "documents", "best")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_hand_back, "block long, slot int, n_links long, n_best long, count_sum long")
    )
    docs = index.filter("pair is null").drop("pair", "plane", "dense", "documents", "bits")
    filled = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum"))
    return docs.join(sums, ["block", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *filled, "groups_sha256", "row_key"
    )
