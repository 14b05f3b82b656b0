"""Exact top-k inner-product search with a bit-sliced index.

The index cuts vectors into blocks of rows. For every dimension it keeps the
leading bits of the quantised components as bitmaps, one bit for each row. A
query's score is a sum of products, so bitmaps are added up with carry-save
arithmetic, once for every set bit of a query component. The result is the
score of all rows of the block, in bitmaps, short of a bounded remainder.

The best rows are selected from the most significant bitmap downward. Rows that
the remainder could still lift into the result are resolved with full precision.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.storage import stored

SLICES = 6
BLOCK_ROWS = 32_768
QUERIES = 256
_BLOCK = "dimensions int, ids binary, components binary"
_FOUND = "query_id long, query_key long, vec_id long, score long"


def _gather(rows: int):
    """Rows (id, quantised vector, key) as blocks of at most ``rows`` vectors of one length."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(length: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(length), strict=True)
            values = [length], [np.array(ids, np.int64).tobytes()], [np.concatenate(vectors).tobytes()]
            kinds = pa.int32(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["dimensions", "ids", "components"]
            )

        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in (0, 2))
            vectors = batch.column(1)
            flat, edges = vectors.values.to_numpy(), vectors.offsets.to_numpy()
            for n, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                same = held.setdefault(int(end - start), [])
                same.append(((ids[n], keys[n]), flat[start:end].astype(np.int64)))
                if len(same) == rows:
                    yield block(int(end - start))
        for length in list(held):
            yield block(length)

    return gather


class BitSlices:
    """Bitmaps of the leading bits of every component of a block's vectors."""

    def __init__(self, vectors: np.ndarray):
        self.low = vectors.min(axis=0)
        lifted = vectors - self.low
        bits = int(lifted.max()).bit_length()
        self.dropped = max(0, bits - SLICES)
        self.largest = (1 << max(bits, self.dropped)) - 1
        self.kept = bits - self.dropped
        self.rows = len(vectors)
        self.words = -(-self.rows // 64)
        self.all = self.bitmap(np.ones(self.rows, bool))
        top = lifted >> self.dropped
        self.slices = [
            [self.bitmap(top[:, d] >> b & 1 == 1) for b in range(self.kept)] for d in range(vectors.shape[1])
        ]
        self.inverse = [[self.all & ~s for s in slices] for slices in self.slices]

    def bitmap(self, flags: np.ndarray) -> np.ndarray:
        out = np.zeros(self.words * 8, np.uint8)
        packed = np.packbits(flags, bitorder="little")
        out[: len(packed)] = packed
        return out.view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of every row's score, lowest first, and how much a row's true score may lie above.

        Scores are lifted by the same amount for all rows and divided by the
        weight of the bits that the index drops. A negative query component
        counts the inverse slices, so nothing is ever subtracted.
        """
        levels: list[list[np.ndarray]] = [[]]
        for slices, inverse, factor in zip(self.slices, self.inverse, query.tolist(), strict=True):
            used, factor = (slices, factor) if factor > 0 else (inverse, -factor)
            for bit in range(factor.bit_length()):
                if factor >> bit & 1:
                    for b, bitmap in enumerate(used):
                        _add(levels, bit + b, bitmap)
        for level in range(len(levels) + 2):
            while level < len(levels) and len(levels[level]) > 1:
                a, b = levels[level].pop(), levels[level].pop()
                _add(levels, level, a ^ b)
                _add(levels, level + 1, a & b)
        total = [level[0] if level else np.zeros(self.words, np.uint64) for level in levels]
        return total, int(np.abs(query).sum())

    def candidates(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """Rows that can be among the ``k`` best of the ``allowed`` ones."""
        total, slack = self.scores(query)
        surely, maybe, threshold = np.zeros(self.words, np.uint64), allowed, 0
        for level in range(len(total) - 1, -1, -1):
            ones = maybe & total[level]
            if int(np.bitwise_count(surely | ones).sum()) >= k:
                maybe, threshold = ones, threshold | 1 << level
            else:
                surely, maybe = surely | ones, maybe & ~total[level]
        # A row's true score is less than ``slack`` units above its bitmaps' value.
        limit = max(0, threshold - slack)
        above, equal = np.zeros(self.words, np.uint64), allowed
        for level in range(len(total) - 1, -1, -1):
            if limit >> level & 1:
                equal = equal & total[level]
            else:
                above, equal = above | (equal & total[level]), equal & ~total[level]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little")[: self.rows])


def _add(levels: list[list[np.ndarray]], level: int, bitmap: np.ndarray) -> None:
    """Add a bitmap at a level; three bitmaps of a level become one there and one above."""
    while True:
        while len(levels) <= level:
            levels.append([])
        held = levels[level]
        held.append(bitmap)
        if len(held) < 3:
            return
        a, b, c = held
        odd = a ^ b
        held[:] = [odd ^ c]
        bitmap, level = (a & b) | (odd & c), level + 1


def _search(k: int):
    """The ``k`` best rows of a block for every query of a chunk."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for batch in batches:
            for dimensions, ids, components, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids != last:
                    vectors = np.frombuffer(components, np.int64).reshape(-1, max(1, dimensions))
                    names = np.frombuffer(ids, np.int64).reshape(-1, 2)[:, 0]
                    last, index = ids, BitSlices(vectors)
                found = []
                asked = np.frombuffer(query_ids, np.int64).reshape(-1, 2)
                for (query_id, key), query in zip(
                    asked, np.frombuffer(queries, np.int64).reshape(len(asked), -1), strict=True
                ):
                    own = np.flatnonzero(names == query_id)
                    allowed = index.all
                    if len(own):
                        flags = np.ones(len(names), bool)
                        flags[own] = False
                        allowed = index.bitmap(flags)
                    rows = index.candidates(query, k, allowed)
                    scores = vectors[rows] @ query
                    best = np.lexsort((names[rows], -scores))[:k]
                    found.append((np.full(len(best), query_id), np.full(len(best), key), names[rows[best]], scores[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                    ["query_id", "query_key", "vec_id", "score"],
                )

    return search


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    Components are quantised to ``floor(scale * x)``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller
    id. A query is compared with every row of another id and the same number of
    dimensions. Rows without an id take no part, nor do vectors that are null
    or empty or hold a null or non-finite component. Queries that repeat both
    id and vector are answered once.
    """
    number = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), number.alias("vector"), is_query.alias("asked"))
    rows = stored(rows.withColumn("key", F.xxhash64("id", "vector")), "search-vectors")
    parts = max(1, round(rows.count() / BLOCK_ROWS))
    columns = ("id", "vector", "key")
    index = rows.select(*columns).repartition(parts, "key", "id").mapInArrow(_gather(BLOCK_ROWS), _BLOCK)
    queries = rows.filter("asked").select(*columns).dropDuplicates(["id", "key"]).mapInArrow(_gather(QUERIES), _BLOCK)
    # Blocks of rows meet blocks of queries: every query has to see every row.
    pairs = stored(index, "search-index").crossJoin(
        stored(queries, "search-queries").select(
            F.col("dimensions").alias("asked"), F.col("ids").alias("query_ids"), F.col("components").alias("queries")
        )
    )
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.filter("asked = dimensions")
        .drop("asked")
        .mapInArrow(_search(k), _FOUND)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
