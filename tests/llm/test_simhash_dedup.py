"""SimHash duplicates against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from reqlens.llm import simhash_dedup as S

SCHEMA = "doc_id long, text string, mark string, row_key string, fingerprint string, component string"


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _texts():
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in "abcdefghijklmnop"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base = text(150)
    near = [" ".join(w if draw.random() > 0.02 else draw.choice(words) for w in base.split()) for _ in range(60)]
    texts = [base, base.upper(), *near, *(f"{base} {text(k)}" for k in range(1, 12)), *(text(draw.randint(1, 30)) for _ in range(60))]
    return [*texts, None, "", " \t\v\n", "é 中", "one two three", "  one\ttwo\nthree ", text(9000), "ha " * 70_000]


def test_links_match_all_pairs(spark):
    texts = _texts()
    rows = [(100 - i, t, "own", "own", "own", "own") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[5], None, None, None, None), (None, None, None, None, None, None)]
    marks = [_plain_fingerprint(t) for _, t, *_ in rows]
    part = list(range(len(rows)))
    for a, x in enumerate(marks):
        for b, y in enumerate(marks[:a]):
            if (x ^ y).bit_count() <= 4 and part[a] != part[b]:
                part = [part[b] if p == part[a] else p for p in part]
    least = {p: min((i for (i, *_), q in zip(rows, part) if q == p and i is not None), default=None) for p in part}
    expected = [(i, f"{m:016x}", least[p]) for (i, *_), m, p in zip(rows, marks, part)]
    got = S.simhash_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, got.select("doc_id", "fingerprint", "component_id").collect()), key=repr) == sorted(expected, key=repr)
    assert len(set(part)) < len(rows) - 20
    assert S.simhash_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_close_fingerprints_share_a_variant(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(300):
        mark = draw.getrandbits(64)
        other = mark
        for bit in draw.sample(range(64), 4):
            other ^= 1 << bit
        rows.append(tuple(np.array([mark, other], np.uint64).view(np.int64).tolist()))
    pairs = spark.createDataFrame(rows, "a long, b long")
    variants = pairs.select(S.deletion_variants(pairs.a), S.deletion_variants(pairs.b)).collect()
    assert all(set(a) & set(b) for a, b in variants) and len(set(variants[0][0])) == 64


def test_a_large_group_keeps_its_parts():
    draw = np.random.default_rng(1)
    # Two balls of fingerprints around far centres, and single ones.
    balls = [np.uint64(c) ^ (np.uint64(1) << draw.integers(0, 40, (500, 3), dtype=np.uint64)).sum(axis=1, dtype=np.uint64) for c in (0, 2**63 + 2**62 - 1)]
    marks = np.unique(np.concatenate([*balls, draw.integers(0, 2**63, 50, dtype=np.uint64)]))
    root = {int(m): int(m) for m in marks}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in S.links_of_group(marks):
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            assert (x ^ y).bit_count() <= 4
            root[find(x)] = find(y)
    close = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4
    assert all(find(int(marks[i])) == find(int(marks[j])) for i, j in np.argwhere(close))
