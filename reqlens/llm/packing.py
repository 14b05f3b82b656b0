"""Best-fit packing of tokenised documents into training sequences.

Documents are dealt over partitions, and each partition packs its own by
best-fit decreasing. Dual feasible functions give a lower bound on the number of
sequences a partition needs. A partition that meets its bound is certified and
stays as it is. The others exchange the documents of their sequences that still
have room: these are dealt anew and packed again, for a few rounds.
"""

import json
import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import kept, row_key, stored

SEQUENCE = 2048
PER_PARTITION = 50_000
ROUNDS = 3
KNOWN_WORDS = 500_000
_PIECE = "row_key long, doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECE + ", sequence_id long, offset long, room long, gap long"
# How the vocabulary splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 100_000
_long_space = re.compile(rf"\s{{{LONG_SPACE}}}").search
_near_space = re.compile(r"\s | \s").search


def read_vocabulary(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special texts of a byte-level BPE tokenizer file, with their ids, which follow its merges.

    The file writes printable bytes of Latin-1 as themselves and the others, in
    order, as the letters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    content = json.loads(tokenizer)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    return {bytes(map(letters.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}, special


class ByteLevel:
    """Encodes texts as a byte-level BPE tokenizer file says, special tokens spelled out in them too if wanted."""

    def __init__(self, tokenizer: str, special: bool = True):
        self.content = tokenizer
        self.ranks, self.special = read_vocabulary(tokenizer)
        self.special = self.special if special else {}
        name = f"{__name__}-{zlib.crc32(tokenizer.encode())}"
        self.fast = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)
        self.slow = None

    def encode(self, text: str) -> list[int]:
        # The pattern of the fast encoder fails on hundreds of thousands of white-space characters in a row.
        if len(text) < LONG_SPACE or not _long_space(text):
            return self.fast.encode(text, allowed_special="all") if self.special else self.fast.encode_ordinary(text)
        if self.slow is None:
            self.slow = tokenizers.Tokenizer.from_str(self.content)
            self.slow.encode_special_tokens = not self.special
        return self.slow.encode(text, add_special_tokens=False).ids


class SpacedWords(dict):
    """Ids of words with a space before them, as little-endian 32-bit integers, filled in as they are asked for."""

    def __init__(self, encoding: ByteLevel):
        self.encode = encoding.encode

    def ids(self, text: str) -> bytes:
        ids = array("I", self.encode(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self.ids(f" {word}")
        if len(word) < 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a text. A token never spans the start of a single space, so words can be looked up one by one."""
        if _near_space(text):
            return self.ids(text)
        first, *words = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, words))


def token_ids(tokenizer: str) -> SpacedWords:
    """The words known to this process for a tokenizer file's content; later tasks go on with them."""
    return kept(f"words-{zlib.crc32(tokenizer.encode())}", lambda: SpacedWords(ByteLevel(tokenizer)))


def cut(ids: bytes, longest: int = SEQUENCE) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (number, start, length, checksum) of a document's ids; only the first may be shorter than ``longest``."""
    total = len(ids) // 4
    first = total % longest or longest
    edges = [0, *range(first, total + 1, longest)]
    for number, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
        yield number, start, end - start, zlib.crc32(ids[4 * start : 4 * end])


def _read_pieces(vocabulary, longest: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_ids(vocabulary.value)
        for batch in batches:
            keys, docs, texts = (c.to_pylist() for c in batch.columns)
            rows = []
            for key, doc, text in zip(keys, docs, texts, strict=True):
                rows += [(key, doc, *piece) for piece in cut(tokens.of(text or "") + b"\0\0\0\0", longest)]
            yield _batch(rows, _PIECE)

    return read


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    fields = [field.split() for field in names.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    kinds = {"long": pa.int64(), "int": pa.int32()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )


def fewest_bins(lengths: np.ndarray, capacity: int = SEQUENCE) -> int:
    """A lower bound on the bins that items of these lengths need, by dual feasible functions.

    For each limit up to half the capacity, items that leave less room than the
    limit count as a whole bin, and items shorter than the limit count nothing.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, mass = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    limits = np.arange(0, capacity // 2 + 1)
    whole = number[-1] - number[capacity - limits]
    between = mass[capacity - limits] - np.where(limits > 0, mass[limits - 1], 0)
    return int((whole + -(-between // capacity)).max())


def best_fit(lengths: list[int], capacity: int = SEQUENCE) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of every item, taken in the given order, and the room left in every bin.

    An item goes into the bin with the least room that holds it. Bins are kept
    by room, and the set bits of one integer say which rooms exist.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, offsets, left = 0, [], [], []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        bins.append(chosen)
        offsets.append(capacity - room)
        left[chosen] = room - length
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins, offsets, left


def _pack(turn: int, capacity: int):
    """Pack the partitions in turn; rows come sorted by partition and descending length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part, group in groupby(rows, key=lambda row: row[0]):
            pieces = [row[1:] for row in group]
            lengths = [piece[4] for piece in pieces]
            bins, offsets, left = best_fit(lengths, capacity)
            gap = len(left) - fewest_bins(np.array(lengths), capacity)
            first = turn << 58 | part << 24
            placed = [
                (*piece, first + b, offset, left[b], gap) for piece, b, offset in zip(pieces, bins, offsets, strict=True)
            ]
            yield _batch(placed, _PLACED)

    return pack


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    capacity: int = SEQUENCE,
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    A document is its token ids and a closing id 0; a null text is empty. Only
    documents longer than a sequence are cut. ``vocabulary`` is the path of a
    tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Where
    a text spells out one of its special tokens, it gets that token's id.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``sequence_id``, ``offset`` (place
    in the sequence, gapless from 0) and ``row_key``, a hash of id and text.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(row_key(id_, text).alias("row_key"), id_.alias("doc_id"), text.alias("text"))
    left = stored(rows.mapInArrow(_read_pieces(shared, capacity), _PIECE), "packing-pieces")
    done = []
    for turn in range(ROUNDS):
        parts = max(1, -(-left.count() // PER_PARTITION))
        part = F.pmod(F.xxhash64("row_key", "piece", F.lit(turn)), F.lit(parts))
        placed = stored(
            left.select(part.alias("part"), *(field.split()[0] for field in _PIECE.split(", ")))
            .repartition(parts, "part")
            .sortWithinPartitions("part", F.desc("length"), "row_key", "piece")
            .mapInArrow(_pack(turn, capacity), _PLACED),
            "packing-placed",
        )
        again = (F.col("gap") > 0) & (F.col("room") > 0)
        if turn == ROUNDS - 1 or parts == 1:
            done.append(placed)
            break
        done.append(placed.filter(~again))
        left = placed.filter(again)
        if left.isEmpty():
            break
    packed = done[0]
    for more in done[1:]:
        packed = packed.union(more)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "row_key")
