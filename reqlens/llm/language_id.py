"""Language identification by sparse logistic regression on character n-grams.

Texts are TF-IDF vectors of hashed n-grams of one to three characters of the
lower-case text. The document frequencies come from all training documents. A
multinomial logistic regression is fitted on a bounded sample of each language
with the follow-the-regularised-leader rule, whose elastic-net penalty keeps the
weights sparse. A temperature, fitted on a part of the sample that the training
leaves out, then calibrates the probabilities.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.llm.storage import row_key

FEATURES = 1 << 15
SAMPLE, MOST_OF_LABEL = 4_000, 1_000
UNKNOWN = "und"
PART = 1 << 20


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text: distinct features and their counts. Long texts are counted in parts."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data), PART):
        one = data[start : start + PART + 2]
        two = one[:-1] * np.uint32(16777619) + one[1:]
        three = two[:-1] * np.uint32(16777619) + one[2:]
        for n, grams in enumerate((one[:PART], two[:PART], three[:PART])):
            slots = (grams * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(17)
            counts += np.bincount(slots, minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used]


def vector(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vector of length 1: its features and values."""
    used, counts = features(text)
    values = (1 + np.log(counts)) * rarity[used]
    return used, values / max(np.sqrt(values @ values), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(
    samples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    epochs: int = 3,
    rate: float = 1.0,
    lasso: float = 1e-3,
    ridge: float = 1e-3,
    seed: int = 5,
) -> np.ndarray:
    """Weights (feature, class) by follow-the-regularised-leader with per-coordinate rates."""
    lead = np.zeros((FEATURES, classes))
    squares = np.zeros_like(lead)

    def weights(rows) -> np.ndarray:
        z, n = lead[rows], squares[rows]
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / ((1 + np.sqrt(n)) / rate + ridge)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            used, values = samples[i]
            w = weights(used)
            error = softmax(values @ w)
            error[labels[i]] -= 1
            gradient = np.outer(values, error)
            n = squares[used]
            squares[used] = n + gradient**2
            lead[used] += gradient - (np.sqrt(squares[used]) - np.sqrt(n)) / rate * w
    return weights(slice(None))


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    grid = np.geomspace(0.02, 5, 60)
    if not len(labels):
        return 1.0
    right = np.arange(len(labels)), labels
    return float(min(grid, key=lambda t: -np.log(softmax(scores / t)[right] + 1e-300).sum()))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task hold each feature; the last entry counts the texts."""
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            total[features(text)[0]] += 1
            total[-1] += 1
    if total[-1]:
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["counts"])


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, rarity, temperature = model.value
        for batch in batches:
            found, scores = [], []
            for text in batch.column(0).to_pylist():
                if not names or not text or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                used, values = vector(text, rarity)
                chances = softmax(values @ weights[used] / temperature)
                best = int(chances.argmax())
                found.append(names[best])
                scores.append(float(chances[best]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["row", "lang_pred", "score"],
            )

    return predict


def identify_languages(
    docs: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    carry: list[str] | None = None,
    sample: int = SAMPLE,
) -> DataFrame:
    """Predict the language of every text, learning from the labelled rows that ``learn_from`` selects.

    Returns a row for every input row: ``row``, a struct of its columns (all, or
    those that ``carry`` names), ``lang_pred`` (a learned label, or ``und`` for a
    null text and one without letters) and ``score``, the probability of the
    label (0 for ``und``). Without any labelled row everything is ``und``.

    ``sample`` bounds the texts that the regression is fitted on; every language
    gets an equal part of it, at most 1,000 texts, drawn by a hash. Everything else reads all rows.
    """
    text, label = F.col(text_col), F.col(label_col).cast("string")
    known = docs.filter(learn_from & label.isNotNull() & text.rlike(r"\p{L}"))
    known = known.select(text.alias("text"), label.alias("label"), row_key(F.col(id_col), text).alias("drawn"))
    summed = known.select("text").mapInArrow(_frequencies, "counts array<long>").select(F.posexplode("counts"))
    counts = np.zeros(FEATURES + 1)
    for row in summed.groupBy("pos").agg(F.sum("col").alias("texts")).collect():  # a row per feature
        counts[row.pos] = row.texts
    rarity = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1

    sizes = known.groupBy("label").agg(F.approx_count_distinct("drawn").alias("texts")).collect()  # a row per class
    each = max(1, min(MOST_OF_LABEL, sample // max(1, len(sizes))))
    # The smallest hashes are drawn. A limit on the hash lets about twice as many through, however frequent a label is.
    limits = [(r["label"], min(2**63 - 1, (2 * each + 50) * 2**64 // max(1, r["texts"]) - 2**63)) for r in sizes]
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "label string, most long"))
    turn = F.row_number().over(Window.partitionBy("label").orderBy("drawn"))
    drawn = known.join(limits, "label").filter("drawn <= most").withColumn("turn", turn).filter(F.col("turn") <= each)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [vector(t, rarity) for t in batch.column(0).to_pylist()]
            used = pa.array([u.astype(np.int32).tobytes() for u, _ in vectors], pa.binary())
            values = pa.array([v.astype(np.float32).tobytes() for _, v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), used, values], ["label", "drawn", "used", "values"])

    rows = sorted(
        drawn.select("text", "label", "drawn").mapInArrow(read, "label string, drawn long, used binary, values binary").collect(),
        key=lambda row: (row["drawn"], row["label"]),
    )
    names = sorted({row["label"] for row in rows})
    labels = np.array([names.index(row["label"]) for row in rows], int)
    samples = [(np.frombuffer(row["used"], np.int32), np.frombuffer(row["values"], np.float32)) for row in rows]
    kept = np.arange(len(rows)) % 5 == 4
    weights = fit([s for s, k in zip(samples, kept, strict=True) if not k], labels[~kept], max(1, len(names)))
    scores = np.array([values @ weights[used] for (used, values), k in zip(samples, kept, strict=True) if k])
    model = names, weights.astype(np.float32), rarity, best_temperature(scores, labels[kept])
    carried = F.struct(*(F.col(f"`{name}`") for name in carry or docs.columns))
    rows = docs.select(text.alias("text"), carried.alias("row"))
    schema = T.StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), schema)
