"""Token alignment against whole texts encoded at once and links counted one by one."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reqlens.llm import token_alignment as A
from reqlens.llm.packing import read_vocabulary

SCHEMA = "doc_id long, text string, pair string, block string, row_key string"


@pytest.fixture(scope="module")
def tools():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        names = {i: t for t, i in read_vocabulary(file.read())[0].items()}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return first, names, second


def _piece_bytes(piece):
    return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()


def _groups(text, tools):
    """Groups of token ids of a whole text, by walking along its bytes."""
    first, names, second = tools
    if not text:
        return []
    a = [(i, names[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, _piece_bytes(second.id_to_piece(i))) for i in second.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
        return []
    groups, x, y = [], 0, 0
    while x < len(a):
        groups.append(([a[x][0]], []))
        ahead, x = len(a[x][1]), x + 1
        while ahead:
            side, tokens, at = (0, a, x) if ahead < 0 else (1, b, y)
            groups[-1][side].append(tokens[at][0])
            ahead += len(tokens[at][1]) * (1 - 2 * side)
            x, y = x + 1 - side, y + side
    return groups


def _texts():
    draw = random.Random(2)
    words = ["the", "Hello,", "naïve", "don't", "中文字", "xyzzyqua", "42,000", "e.g.", "über", "<|endoftext|>", "</s>", "🙂", "a"]
    texts = [draw.choice((" ", " ", "\n")).join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(60)]
    odd = [None, "", " ", "\n", "a  b", " a", "a ", "tab\tand\r\nline \n end\n\n", "low ▁ line", " x y z", "\x1c a \x1c", "é é"]
    return [*texts, *odd, "x" * 5000, "ab " * 30_000, " " * 2000 + "z", texts[0]]


def test_alignment_matches_whole_texts(spark, tools):
    rows = [(i, t, "own", "own", "own") for i, t in enumerate(_texts())] + [(None, "a b", None, None, None)] * 2
    groups = [_groups(t, tools) for _, t, *_ in rows]
    links = [Counter((i, j) for a, b in g for i in a for j in b) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    expected = []
    for (doc, *_), g, found in zip(rows, groups, links, strict=True):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        best = sum(n for (i, j), n in found.items() if counts[i, j] == highest[i])
        total = sum(n * counts[pair] for pair, n in found.items())
        sha = hashlib.sha256(text.encode()).hexdigest() if g else ""
        sizes = [sum(len(side[k]) for side in g) for k in (0, 1)]
        expected.append((doc, *sizes, len(g), found.total(), best, total, sha))
    index = A.index_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = [tuple(r)[:8] for r in A.align_documents(index).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    pairs = {(r.first_id, r.second_id): (r.documents, r.links) for r in A.token_pairs(index).collect()}
    total = sum(links, Counter())
    assert pairs == {pair: (n, total[pair]) for pair, n in counts.items()}


def test_no_documents(spark):
    assert A.align_documents(A.index_documents(spark.createDataFrame([], SCHEMA))).collect() == []
