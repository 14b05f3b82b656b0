"""Scoring texts with a gated recurrent language model.

The probability of a word is factored: the recurrent network gives the
probability of the word's class, and then that of the word within its class.
The most frequent words are classes of their own; the other words share classes
by their last two bytes. In a shared class, the most frequent words are members
of their own, and the rest is one member, which the counts of the whole training
corpus divide among its words.

Counts are gathered from every training document. The network is trained by
truncated backpropagation in all tasks at once: each starts from common weights,
works through its own part of the documents, and the results are averaged.
Words that are frequent enough to be few are looked up in each task; the counts
of the others come from a join, so the vocabulary may grow without bound.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import row_key, stored
from reqlens.llm.words import blocks, split_words

HIDDEN, CLASSES, OWN, MEMBERS = 16, 128, 64, 64
SHARED = CLASSES - OWN
FREQUENT = 1 << 20
SMOOTHING = 0.1
END = np.uint64(1)
LANES, WINDOW, FLUSH = 1024, 32, 4_000_000
MEMBER_RATE = 40.0
_SCORED = "row long, doc_id long, row_key long, held_out boolean, n_tokens long, known long, logs double, classes double, rare array<long>"
_TRAINED = ", ".join(["at long", "seen long", *(f"w{k} double" for k in range(HIDDEN))])


class Tokens:
    """Hashes and endings of the tokens of some texts; each text closes with an end token."""

    def __init__(self, texts: list[bytes]):
        words = split_words(texts)
        data = np.frombuffer(words.data or b" ", np.uint8)
        last = data[words.ends - 1].astype(np.int64)
        before = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.int64)
        stops = words.bounds[1:]
        self.keys = np.insert(words.hashes, stops, END).view(np.int64)
        self.endings = np.insert(last << 8 | before, stops, 0)
        self.lengths = np.diff(words.bounds) + 1


def _texts(column: pa.Array) -> list[bytes]:
    return [(t or b"").lower() for t in column.cast(pa.binary()).to_pylist()]


def _merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their endings and summed counts."""
    keys, endings, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[firsts], endings[order][firsts], np.add.reduceat(counts[order], firsts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a task with their counts; a word may come again after every few million."""
    parts, size = [], 0

    def flush() -> pa.RecordBatch:
        columns = [pa.array(x, pa.int64()) for x in _merged(parts)]
        return pa.RecordBatch.from_arrays(columns, ["key", "ending", "count"])

    for batch in batches:
        texts = _texts(batch.column(0))
        for block in blocks(texts):
            tokens = Tokens(texts[block])
            parts.append(_merged([(tokens.keys, tokens.endings, np.ones(len(tokens.keys), np.int64))]))
            size += len(parts[-1][0])
            if size > FLUSH:
                yield flush()
                parts, size = [], 0
    if parts:
        yield flush()


class Vocabulary:
    """Classes of all words, and the counts of the frequent ones.

    ``frequent`` are (key, ending, count) of the frequent words, ``endings``
    are (ending, count, types) of all words by their ending.
    """

    def __init__(self, frequent: np.ndarray, endings: np.ndarray):
        frequent = frequent[np.lexsort((frequent[:, 0], -frequent[:, 2]))]
        own = frequent[frequent[:, 0] != int(END)][: OWN - 1]
        mass = dict(zip(endings[:, 0].tolist(), endings[:, 1:].tolist(), strict=True))
        for _, ending, count in own.tolist():
            mass[ending] = [mass[ending][0] - count, mass[ending][1] - 1]
        ends, _ = mass.pop(0, [0, 0])
        shared = sorted(mass, key=lambda e: (-mass[e][0], e))
        self.by_ending = np.full(1 << 16, CLASSES - 1, np.uint8)
        self.by_ending[shared[: CLASSES - OWN - 1]] = np.arange(OWN, OWN + len(shared[: CLASSES - OWN - 1]))
        counts, types = np.zeros(CLASSES), np.zeros(CLASSES)
        counts[0], types[0] = ends, 1
        counts[1 : len(own) + 1], types[1 : len(own) + 1] = own[:, 2], 1
        for ending, (count, number) in mass.items():
            counts[self.by_ending[ending]] += count
            types[self.by_ending[ending]] += number
        self.class_counts = counts
        order = np.argsort(frequent[:, 0])
        self.keys, self.logs = frequent[order, 0], np.log10(frequent[order, 2] + SMOOTHING)
        classes = self.by_ending[frequent[:, 1]]
        classes[frequent[:, 0] == int(END)] = 0
        rank = {key: n + 1 for n, key in enumerate(own[:, 0].tolist())}
        for n in range(min(len(frequent), OWN)):
            classes[n] = rank.get(int(frequent[n, 0]), classes[n])
        by_class = np.argsort(classes, kind="stable")
        sizes = np.bincount(classes, minlength=CLASSES)
        members = np.empty(len(classes), np.int64)
        members[by_class] = np.arange(1, len(classes) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        members[(members >= MEMBERS) | (classes < OWN)] = 0
        named = members > 0
        self.member_counts = np.zeros((SHARED, MEMBERS))
        self.member_counts[classes[named].astype(int) - OWN, members[named]] = frequent[named, 2]
        # The rest of each class keeps room for one word that training never saw.
        rest = counts[OWN:] - self.member_counts.sum(axis=1)
        self.member_counts[:, 0] = rest + SMOOTHING * (types[OWN:] - (self.member_counts[:, 1:] > 0).sum(axis=1) + 1)
        self.rest_logs = np.concatenate([np.zeros(OWN), np.log10(self.member_counts[:, 0])])
        self.classes, self.members = classes[order], members[order].astype(np.uint8)

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class and member of every token, log10 of its smoothed count, and whether the count is known here."""
        at = np.minimum(np.searchsorted(self.keys, tokens.keys), max(0, len(self.keys) - 1))
        here = self.keys[at] == tokens.keys if len(self.keys) else np.zeros(len(tokens.keys), bool)
        classes = np.where(tokens.keys == int(END), np.uint8(0), self.by_ending[tokens.endings])
        members, logs = np.zeros(len(here), np.uint8), np.zeros(len(here))
        classes[here], members[here], logs[here] = self.classes[at[here]], self.members[at[here]], self.logs[at[here]]
        return classes, members, logs, here

    def counted(self, classes: np.ndarray, members: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """What to take from the tokens' ``logs`` to leave the part of their probability that counts give."""
        return np.where((classes < OWN) | (members > 0), logs, self.rest_logs[classes])


class Blocks:
    """Tokens of shared classes in blocks of one class each, for products with the class's own weights."""

    def __init__(self, classes: np.ndarray, size: int):
        self.at = np.flatnonzero(classes >= OWN)
        self.at = self.at[np.argsort(classes[self.at], kind="stable")]
        counts = np.bincount(classes[self.at].astype(int) - OWN, minlength=SHARED)
        blocks = -(-counts // size)
        self.owners = np.repeat(np.arange(SHARED), blocks)
        shift = (np.cumsum(blocks) - blocks) * size - (np.cumsum(counts) - counts)
        self.places = np.arange(len(self.at)) + np.repeat(shift, counts)
        self.size = size

    def fill(self, rows: np.ndarray) -> np.ndarray:
        """The tokens' rows by block; places without a token are 0."""
        out = np.zeros((len(self.owners) * self.size, rows.shape[1]), np.float32)
        out[self.places] = rows[self.at]
        return out.reshape(len(self.owners), self.size, rows.shape[1])


class Network:
    """A gated recurrent unit over word classes, with a softmax over the next word's class and one over its members."""

    SHAPES = (
        (CLASSES, 3 * HIDDEN),
        (HIDDEN, 3 * HIDDEN),
        (HIDDEN, CLASSES),
        (CLASSES,),
        (SHARED, HIDDEN, MEMBERS),
        (SHARED, 1, MEMBERS),
    )

    def __init__(self, flat: np.ndarray):
        edges = np.cumsum([0, *(int(np.prod(s)) for s in self.SHAPES)])
        self.flat = flat.astype(np.float32)
        self.inputs, self.state, self.outputs, self.bias, self.members, self.member_bias = (
            self.flat[a:b].reshape(s) for a, b, s in zip(edges[:-1], edges[1:], self.SHAPES, strict=True)
        )

    @classmethod
    def new(cls, class_counts: np.ndarray, member_counts: np.ndarray, seed: int = 3) -> "Network":
        """Random weights that at first give every class its share of the corpus, and every member its share of the class."""
        net = cls(np.random.default_rng(seed).normal(0, 0.2, sum(int(np.prod(s)) for s in cls.SHAPES)))
        net.outputs *= 0.1
        net.bias[:] = np.log((class_counts + SMOOTHING) / (class_counts + SMOOTHING).sum())
        net.members[:] = 0
        shares = member_counts / member_counts.sum(axis=1, keepdims=True)
        net.member_bias[:, 0] = np.log(np.maximum(shares, 1e-30))  # members without a word stay at 0
        return net

    def member_scores(self, states: np.ndarray, blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
        """States by block, and the scores of all members of their classes."""
        states = blocks.fill(states)
        return states, states @ self.members[blocks.owners] + self.member_bias[blocks.owners]

    def step(self, h: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
        given, kept = self.inputs[x], h @ self.state
        gates = np.tanh(0.5 * (given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])) * 0.5 + 0.5
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
        return h + update * (new - h), update, reset, new, kept[:, 2 * HIDDEN :]

    def score(self, classes: np.ndarray, members: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sum of log10 probabilities of the classes and members of each text.

        Texts are laid end to end in lanes that run side by side. The state runs
        through a text from its first to its last token, window after window.
        """
        lanes = [(0, n, []) for n in range(min(LANES, len(lengths)))]
        for text in np.argsort(-lengths, kind="stable"):
            size, n, held = lanes[0]
            heapq.heapreplace(lanes, (size + int(lengths[text]), n, [*held, text]))
        lanes.sort(key=lambda lane: (-lane[0], lane[1]))
        sizes = np.array([size for size, _, _ in lanes])
        firsts = np.cumsum(lengths) - lengths
        grid, named = np.zeros((2, int(sizes[0]) + 1, len(lanes)), np.uint8)
        starts: dict[int, list[int]] = {}
        places = np.zeros((len(lengths), 2), np.int64)
        for lane, (_, _, held) in enumerate(lanes):
            at = 1
            for text in held:
                grid[at : at + lengths[text], lane] = classes[firsts[text] : firsts[text] + lengths[text]]
                named[at : at + lengths[text], lane] = members[firsts[text] : firsts[text] + lengths[text]]
                places[text] = lane, at - 1
                starts.setdefault(at - 1, []).append(lane)
                at += int(lengths[text])
        logs = np.zeros((len(grid) - 1, len(lanes)), np.float32)
        h = np.zeros((len(lanes), HIDDEN), np.float32)
        for first in range(0, len(logs), WINDOW):
            active = int(np.searchsorted(-sizes, -first))
            h = h[:active]
            states = np.empty((min(WINDOW, len(logs) - first), active, HIDDEN), np.float32)
            for t in range(len(states)):
                if first + t in starts:
                    h[starts[first + t]] = 0
                h = states[t] = self.step(h, grid[first + t, :active])[0]
            for t in range(0, len(states), 4):
                scores = states[t : t + 4].reshape(-1, HIDDEN) @ self.outputs + self.bias
                right = scores[np.arange(len(scores)), grid[first + t + 1 : first + t + 5, :active].reshape(-1)[: len(scores)]]
                np.exp(scores, out=scores)
                logs[first + t : first + t + 4, :active] = (right - np.log(scores.sum(axis=1))).reshape(-1, active)
            after = slice(first + 1, first + 1 + len(states))
            blocks = Blocks(grid[after, :active].reshape(-1), 64)
            scores = self.member_scores(states.reshape(-1, HIDDEN), blocks)[1].reshape(-1, MEMBERS)
            right = scores[blocks.places, named[after, :active].reshape(-1)[blocks.at]]
            np.exp(scores, out=scores)
            within = np.zeros(len(states) * active, np.float32)
            within[blocks.at] = right - np.log(scores.sum(axis=1))[blocks.places]
            logs[first : first + len(states), :active] += within.reshape(-1, active)
        sums = np.vstack([np.zeros((1, len(lanes))), np.cumsum(logs, axis=0, dtype=np.float64)])
        lane, start = places.T
        return (sums[start + lengths, lane] - sums[start, lane]) / np.log(10)

    def train(self, classes: np.ndarray, members: np.ndarray, lanes: int = 256, window: int = 16, rate: float = 0.02) -> None:
        """One pass over a stream of tokens by truncated backpropagation (Adam steps)."""
        lanes = max(1, min(lanes, len(classes) // (2 * window)))
        steps = (len(classes) - 1) // lanes
        xs = classes[: steps * lanes].reshape(lanes, steps).T
        ys, ms = (x[1 : steps * lanes + 1].reshape(lanes, steps).T for x in (classes, members))
        h = np.zeros((lanes, HIDDEN), np.float32)
        dense = len(self.flat) - self.members.size - self.member_bias.size
        mean, square = np.zeros((2, dense), np.float32)
        for n, first in enumerate(range(0, steps, window), 1):
            gradient, h = self._gradient(*(x[first : first + window] for x in (xs, ys, ms)), h)
            # Most members are rare: their weights take plain steps, which do not grow while a word is away.
            self.flat[dense:] -= MEMBER_RATE * gradient[dense:]
            gradient = gradient[:dense]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            self.flat[:dense] -= rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-6)

    def _gradient(self, xs: np.ndarray, ys: np.ndarray, ms: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        out = Network(np.zeros_like(self.flat))
        steps = []
        for x in xs:
            h = np.where((x == 0)[:, None], np.float32(0), h)  # an end token precedes a new text
            after = self.step(h, x)
            steps.append((h, *after))
            h = after[0]
        states = np.concatenate([s[1] for s in steps])
        scores = states @ self.outputs + self.bias
        np.exp(scores, out=scores)
        scores /= (scores @ np.ones(CLASSES, np.float32))[:, None]
        scores[np.arange(len(scores)), ys.reshape(-1)] -= 1
        scores /= len(scores)
        out.outputs[:], out.bias[:] = states.T @ scores, scores.sum(axis=0)
        errors = scores @ self.outputs.T
        blocks = Blocks(ys.reshape(-1), 64)
        if len(blocks.at):
            held, within = self.member_scores(states, blocks)
            flat = np.exp(within, out=within).reshape(-1, MEMBERS)
            used = np.zeros(len(flat), np.float32)
            used[blocks.places] = 1 / len(states)
            flat *= (used / (flat @ np.ones(MEMBERS, np.float32)))[:, None]
            flat[blocks.places, ms.reshape(-1)[blocks.at]] -= np.float32(1 / len(states))
            errors[blocks.at] += (within @ self.members[blocks.owners].transpose(0, 2, 1)).reshape(-1, HIDDEN)[blocks.places]
            firsts = np.flatnonzero(np.diff(blocks.owners, prepend=-1))
            out.members[blocks.owners[firsts]] = np.add.reduceat(held.transpose(0, 2, 1) @ within, firsts)
            out.member_bias[blocks.owners[firsts]] = np.add.reduceat(np.ones((1, blocks.size), np.float32) @ within, firsts)
        errors = errors.reshape(len(xs), -1, HIDDEN)
        later, given = np.zeros_like(h), [None] * len(xs)
        for t in range(len(xs) - 1, -1, -1):
            before, _, update, reset, new, kept = steps[t]
            error = errors[t] + later
            into_new = error * update * (1 - new**2)
            into_update = error * (new - before) * update * (1 - update)
            into_reset = into_new * kept * reset * (1 - reset)
            into_state = np.hstack([into_update, into_reset, into_new * reset])
            given[t] = np.hstack([into_update, into_reset, into_new])
            out.state[:] += before.T @ into_state
            later = np.where((xs[t] == 0)[:, None], np.float32(0), error * (1 - update) + into_state @ self.state.T)
        order = np.argsort(xs, axis=None, kind="stable")
        sorted_xs = xs.reshape(-1)[order]
        firsts = np.flatnonzero(np.diff(sorted_xs.astype(int), prepend=-1))
        out.inputs[sorted_xs[firsts]] = np.add.reduceat(np.concatenate(given)[order], firsts)
        return np.clip(out.flat, -1, 1, out=out.flat), h


def _train(tables, weights: np.ndarray):
    """Weights after a task's texts, in rows and times the number of tokens it saw, and that number."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*tables.value)
        net, seen, held = Network(weights), 0, [np.zeros((2, 1), np.uint8)]
        for batch in batches:
            texts = _texts(batch.column(0))
            held += [np.stack(vocabulary.look_up(Tokens(texts[block]))[:2]) for block in blocks(texts)]
            if sum(x.shape[1] for x in held) > FLUSH:
                net.train(*(stream := np.concatenate(held, axis=1)))
                seen, held = seen + stream.shape[1], [np.zeros((2, 1), np.uint8)]
        if len(held) > 1:
            net.train(*(stream := np.concatenate(held, axis=1)))
            seen += stream.shape[1]
        if seen:
            rows = net.flat.astype(float).reshape(-1, HIDDEN) * seen
            columns = [np.arange(len(rows)), np.full(len(rows), seen), *rows.T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in _TRAINED.split(", ")])

    return train


def _score(tables, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*tables.value)
        net, held, size = Network(weights), [], 0

        def flush() -> pa.RecordBatch:
            columns = [pa.concat_arrays(c) for c in zip(*(h[0] for h in held), strict=True)]
            classes, members, lengths = (np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
            columns[-2] = pa.array(net.score(classes, members, lengths) - columns[-2].to_numpy())
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _SCORED.split(", ")])

        for batch in batches:
            texts = _texts(batch.column(4))
            for block in blocks(texts):
                tokens = Tokens(texts[block])
                classes, members, logs, here = vocabulary.look_up(tokens)
                firsts = np.cumsum(tokens.lengths) - tokens.lengths
                known = np.add.reduceat(here.astype(np.int64), firsts)
                edges = np.concatenate([[0], np.cumsum(tokens.lengths - known)]).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(edges), pa.array(tokens.keys[~here]))
                columns = [c[block] for c in batch.columns[:4]]
                columns += [pa.array(tokens.lengths), pa.array(known), pa.array(np.add.reduceat(logs, firsts))]
                columns += [pa.array(np.add.reduceat(vocabulary.counted(classes, members, logs), firsts)), rare]
                held.append((columns, classes, members, tokens.lengths))
                size += len(classes)
                if size > FLUSH:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return score


def _table(df: DataFrame) -> np.ndarray:
    """A small table of long columns as one array."""
    return np.column_stack([c.to_numpy() for c in df.toArrow().columns]).astype(np.int64).reshape(-1, len(df.columns))


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 3,
) -> DataFrame:
    """Log-probability of every text under a model learned from the rows that are not ``held_out``.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    one end token for each text; a null text is empty. Word counts come from all
    training rows, and so does the network: they are dealt over the ``rounds`` of
    its training, and each row is read in one of them.

    Returns a row for every input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training has seen), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone), ``score``
    (log10 probability by the model) and ``row_key``, a hash of id and text.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        id_.alias("doc_id"),
        row_key(id_, text).alias("row_key"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text.alias("text"),
    )
    training = rows.filter("not held_out")
    counts = stored(
        training.select("text")
        .mapInArrow(_count, "key long, ending long, count long")
        .groupBy("key")
        .agg(F.min("ending").alias("ending"), F.sum("count").alias("count")),
        "language-model-counts",
    )
    tokens, types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # At most FREQUENT words can each make up one part in FREQUENT of all tokens.
    frequent = counts.filter(F.col("count") >= tokens / FREQUENT)
    endings = counts.groupBy("ending").agg(F.sum("count"), F.count("*"))
    tables = _table(frequent), _table(endings)
    vocabulary = Vocabulary(*tables)
    weights = Network.new(vocabulary.class_counts, vocabulary.member_counts).flat
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    for turn in range(rounds):
        part = training.filter(F.pmod("row_key", F.lit(rounds)) == turn).select("text")
        trained = part.mapInArrow(_train(shared, weights), _TRAINED).groupBy("at")
        mean = trained.agg(*(F.sum(f"w{k}") / F.sum("seen") for k in range(HIDDEN)))
        for at, *values in mean.collect():  # the weights of the network, in rows
            weights[at * HIDDEN : (at + 1) * HIDDEN] = values
    scored = stored(
        rows.select("row", "doc_id", "row_key", "held_out", "text").mapInArrow(_score(shared, weights), _SCORED),
        "language-model-scores",
    )
    unseen = float(np.log10(SMOOTHING))
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(counts.select("key", "count"), "key", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.coalesce(F.log10(F.col("count") + SMOOTHING), F.lit(unseen))).alias("rare_logs"),
        )
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (logs - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (types + 1)))).alias("base_score"),
            (logs + F.col("classes")).alias("score"),
            "row_key",
        )
    )
