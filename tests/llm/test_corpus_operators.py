"""Corpus operators on small made-up texts, against plain restatements of their results."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reqlens.llm import exact_dedup, language_id, language_model, mixing, near_dedup, packing, page_text, sharding
from reqlens.llm import storage, substring_dedup, vector_search
from reqlens.llm.storage import repeat_rows
from reqlens.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, row_key string, score string"


def _made_up_rows():
    """Texts with copies, near copies, shared passages, nulls, empty and long texts, and repeated rows."""
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in "abcdefghijklmnop"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = text(80), text(30)
    texts = [text(draw.randint(1, 60)) for _ in range(40)]
    texts += [base, base.upper(), base, *(f"{base} {text(k)}" for k in range(1, 8)), f"{text(9)} {passage} {text(5)}"]
    texts += [f"{passage} {text(40)}", "ha " * 60, "one two three four five " * 9, None, "", " \t\n", "é 中", text(6000)]
    rows = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, "own", "own") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[5], None, None, None, None), (None, None, None, None, None, None)]


ROWS = _made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _words(text, lower=True):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_equal_texts_keep_the_largest_id(docs):
    groups = {}
    for i, t, *_ in ROWS:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    expected = []
    for i, t, *_ in ROWS:
        data = (t or "").encode().lower()
        ids = [x for x in groups[data] if x is not None]
        expected.append((i, max(ids, default=None), len(groups[data]), hashlib.sha256(data).hexdigest()))
    got = exact_dedup.duplicate_groups(docs, capacity=2).collect()
    assert _sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == _sorted(expected)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({r.text_sha256: 1 for r in got})


def test_buckets_split_until_they_fit():
    owner = exact_dedup.split_buckets(np.array([9, 1, 1, 1, 0, 0, 0, 1]), 3)
    assert owner.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


def test_near_duplicates_match_all_pairs(docs):
    sets = []
    for i, t, *_ in ROWS:
        w = _words(t)
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    part = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                part = [part[b] if p == part[a] else p for p in part]
    least = {p: min((i for (i, _), q in zip(sets, part) if q == p and i is not None), default=None) for p in part}
    got = near_dedup.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert _sorted(got) == _sorted((i, len(s), least[p]) for (i, s), p in zip(sets, part))


def test_one_of_each_near_group_stays_whatever_the_ids(spark):
    # Made-up texts: two unrelated ones share an id, and two near copies have none.
    texts = [" ".join(f"{k}{n}" for n in range(60)) for k in "abc"]
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, f"{texts[2]} end")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text[0] for r in kept) == ["a", "b", "c"]


def test_repeated_windows_leave_their_first_place(docs):
    seen, expected = set(), []
    for i, t, *_ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None)):
        w = _words(t, lower=False)
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert _sorted(got) == _sorted(expected)


def test_many_repeats_do_not_let_single_passages_through(spark, monkeypatch):
    for module in (storage, substring_dedup):
        monkeypatch.setattr(module, "FILTER_BITS", 1 << 10, raising=False)
    passage = lambda name: " ".join(f"{name}-{k}" for k in range(60))
    texts = spark.createDataFrame([(passage(i),) for i in range(300)] * 2, "text string")
    repeated = substring_dedup._repeated(texts, substring_dedup._anchors_of).value
    anchors = lambda names: substring_dedup._anchors_of(split_words([passage(i).encode() for i in names]).hashes)
    assert substring_dedup._may_repeat(repeated, anchors([7])).all()
    assert substring_dedup._may_repeat(repeated, anchors(range(300, 400))).mean() < 0.05


def test_packing_places_every_token_once(docs):
    placed = packing.pack_documents(docs, capacity=256).collect()
    sequences, documents = {}, {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault((r.row_key, r.piece), []).append((r.start, r.length))
    for pieces in sequences.values():
        edges = [0, *np.cumsum([length for _, length in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == edges[:-1] and edges[-1] <= 256
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        whole = Tokenizer.from_str(file.read())
    expected = []
    for doc, text, *_ in ROWS:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        edges = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        for n, (a, b) in enumerate(pairwise(edges)):
            expected.append((doc, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert _sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed) == _sorted(expected)
    lengths = np.array([r.length for r in placed])
    assert packing.fewest_bins(lengths, 256) <= len(sequences) <= 1.05 * packing.fewest_bins(lengths, 256) + 1
    assert all(len(set(x)) == 1 for x in documents.values())


def test_word_by_word_ids_match_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    whole = Tokenizer.from_str(content)
    draw, ids = random.Random(2), packing.token_ids(content)
    for _ in range(2000):
        text = "".join(draw.choices([*" \t\n\xa0'sab1.é中<|>", "<|endoftext|>"], k=draw.randint(0, 30)))
        assert ids.of(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
    # Made-up text with far more white space than the fast encoder's pattern can take.
    text = f"a{' ' * 2_000_000}b <|endoftext|>"
    assert ids.of(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_scores_beat_word_counts_and_base_is_exact(spark):
    draw = random.Random(6)
    kinds = [[f"{k}{n}" for n in range(12)] for k in "pq"]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=60))) for i in range(600)]
    held_out = F.col("doc_id") % 10 == 0
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), held_out).collect()
    counts = Counter(w for i, t in rows if i % 10 for w in [*_words(t), None])
    total = sum(counts.values())
    for r in got:
        tokens = [*_words(rows[r.doc_id][1]), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (61, 61, total) and r.base_score == pytest.approx(base)
    test = [r for r in got if r.held_out]
    assert sum(r.score for r in test) > sum(r.base_score for r in test)


def test_words_of_one_class_depend_on_what_came_before(spark):
    # Made-up texts: "mox" follows "left" and "nox" follows "right"; both end alike and are too rare for a class of their own.
    others = " ".join(f"w{n}" for n in range(70))
    rows = [(i, f"{others} {others} left mox right nox") for i in range(300)]
    rows += [(1000, "left mox right nox"), (1001, "left nox right mox")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in language_model.score_texts(frame, F.col("doc_id") >= 1000).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 0.01


def test_network_reads_every_training_text_once(spark, monkeypatch):
    read, train = spark.sparkContext.accumulator(0), language_model._train

    def counted(tables, weights):
        run = train(tables, weights)

        def each(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        return lambda batches: run(each(batches))

    monkeypatch.setattr(language_model, "_train", counted)
    frame = spark.range(300).select(F.col("id").alias("doc_id"), F.concat_ws(" ", "id", F.lit("and more")).alias("text"))
    language_model.score_texts(frame, F.col("doc_id") % 10 == 0)
    assert read.value == 270


def test_mix_comes_near_its_targets(docs):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(ROWS) and all(0 <= r.copies <= 3 for r in got)
    assert _sorted(got) == _sorted(mixing.mix_sources(docs.repartition(5)).collect())
    for target in {r.target for r in got}:
        own = [r for r in got if r.target == target]
        assert abs(sum(r.copies * r.size for r in own) - target) <= max(r.size for r in own)


def test_written_shards_are_in_order(docs, scratch):
    sharding.write_shards(docs, f"{scratch}/shards", shards=3, bucket_bytes=5000)
    found = []
    for shard in range(3):
        folder = f"{scratch}/shards/shard={shard}"
        files = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
        rows = [row for name in files for row in pq.ParquetFile(f"{folder}/{name}").read().to_pylist()]
        assert [r["slot"] for r in rows] == list(range(len(rows)))
        found += [(r["row"]["doc_id"], r["row"]["text"]) for r in rows]
    assert _sorted(found) == _sorted(row[:2] for row in ROWS)


def test_pipeline_on_odd_rows(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    texts, kept = {r[0]: r[1] for r in ROWS}, {r.doc_id for r in packed}
    # Texts without a letter have no language. Copies and near copies leave one of their group.
    assert not {i for i, t in texts.items() if i is not None and not any(map(str.isalpha, t or ""))} & kept
    bodies = [texts[i].lower() for i in kept if i is not None]
    assert len(set(bodies)) == len(bodies) > 20
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in map(_words, bodies)]
    assert not any(100 * len(a & b) >= 75 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    ends = {}
    for r in packed:
        ends.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in ends.values():
        edges = [0, *np.cumsum([length for _, length in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == edges[:-1] and edges[-1] <= packing.SEQUENCE


def test_shards_are_gapless_and_grow_into_the_new_one(docs):
    got = sharding.shuffle_into_shards(docs, 4, bucket_bytes=5000)
    got = got.select("shard", "slot", "row.*", sharding.shard_of(F.col("row.doc_id"), 5).alias("grown")).collect()
    assert _sorted(tuple(r)[2:-1] for r in got) == _sorted(ROWS)
    assert all(r.grown in (r.shard, 4) for r in got)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in {r.shard for r in got}}
    assert all(x == list(range(len(x))) for x in slots.values())


def test_languages_of_held_out_texts(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(("ara eko", "zun wix", "foo bar")[i % 3].split(), k=9)), "abc"[i % 3]) for i in range(150)]
    rows += [(150, None, "a"), (151, "12 ! ²½", "b"), (152, "ara eko", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.row.doc_id: r for r in language_id.identify_languages(frame, F.col("doc_id") % 4 != 2).collect()}
    assert all(got[i].lang_pred == "abc"[i % 3] and 0 <= got[i].score <= 1 for i in range(150))
    assert [got[i].lang_pred for i in (150, 151, 152)] == ["und", "und", "a"]


def test_language_features_are_runs_of_characters():
    assert language_id.features("कखग")[1].sum() == 5 + 4 + 3  # with a space on either side


def test_nearest_vectors_match_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, v) for i, v in enumerate(draw.normal(0, 0.3, (300, 8)).tolist())]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (301, vectors[0][1])]
    odd = [(400, None), (500, [1.0, None]), (600, [float("nan")] * 8), (700, []), (800, [1.0]), (None, vectors[1][1])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 100 == 0, k=5).collect()
    whole = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in vectors]
    expected = []
    for i, v in whole:
        if i % 100 == 0:
            best = sorted((-int(v @ w), j) for j, w in whole if j != i)[:5]
            expected += [(i, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert _sorted(got) == _sorted(expected)


def test_page_text_drops_template_and_keeps_the_article(spark):
    # Made-up pages: with an article element, and with a template that only a neighbour shows.
    article = "<nav>menu</nav><article><h1>A &amp; B</h1><p>one<b>two</b><br>three<p class='ad'>buy<p>four</article>"
    plain = "<div>Our site</div><div>{}</div><div>Call us</div><script>x='</div>'</script>"
    pages = [(1, "http://h/a/1", article), (2, "http://p/a/1", plain.format("first")), (3, None, None)]
    pages += [(4, "http://p/a/2", plain.format("second")), (5, "http://p/a/2", plain.format("second"))]
    got = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "A & B onetwo three four", 2: "first", 3: "", 4: "second", 5: "second"}


def test_text_beside_an_article_element_stays(spark):
    # Made-up pages: the body is in a div, and an article element holds a teaser only.
    html = "<div>Our site</div><div>body {}</div><article>teaser {}</article><footer>{}</footer>"
    pages = [(i, f"http://h/{i}", html.format(i, i, i)) for i in range(3)]
    got = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"body {i} teaser {i}" for i in range(3)}


def test_names_of_wrappers_do_not_empty_a_page():
    # Made-up pages: their text is in elements whose names or kinds could be taken for a menu or a form.
    shown = lambda html: [line.text for line in page_text.text_lines(html) if line.kind]
    assert shown("<div class='layout no-sidebar'>body</div><div class='wide sidebar'>menu</div>") == ["body"]
    assert shown("<form><nav>menu</nav><article>body<div class='comments'><article>reply</article></div></article></form>") == ["body"]
    assert shown("<div id='banner'>top<main>body</main></div><aside><article>teaser</article></aside>") == ["top", "body"]
    assert shown("<article class='notice'>body</article><div class='cookie-notice'>consent</div>") == ["body"]


def test_broken_pages_are_read_in_linear_time():
    # Made-up pages of a megabyte, deliberately broken: tags and quotes that never close, and closing tags of nothing.
    half = "<div>" * 100_000 + "</b>" * 125_000
    for broken in ("<a " * 350_000, "<a <" * 250_000 + '">', "</" * 500_000, "<script " * 125_000, "<p '\"" * 200_000, half):
        start = time.perf_counter()
        lines = page_text.text_lines(f"<main>First words</main>{broken}")
        assert lines[0].text == "First words" and time.perf_counter() - start < 10
    assert [line.text for line in page_text.text_lines('<p title="a>b">One</p><p class="x>Two')] == ["One", "Two"]


def test_pages_of_a_large_host_meet_the_page_before(spark):
    # Made-up pages: five at a time share a section line, which the first of them does not share with the page before.
    pages = [(i, f"http://h/{i:04}", f"<div>Section {i // 5}</div><div>page {i}</div>") for i in range(1500)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in page_text.main_texts(frame).collect()}
    assert got == {i: f"Section {i // 5} page {i}" if i and i % 5 == 0 else f"page {i}" for i in range(1500)}


def test_repeated_rows_follow_their_copies(docs):
    copies = mixing.mix_sources(docs).select("row_key", "copies")
    assert repeat_rows(docs, copies).count() == copies.agg(F.sum("copies")).first()[0]
    assert repeat_rows(docs, copies).columns == docs.columns


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    held_out = F.col("doc_id") == 0
    for found in (
        exact_dedup.duplicate_groups(none),
        near_dedup.near_duplicates(none),
        substring_dedup.remove_repeats(none),
        packing.pack_documents(none),
        language_model.score_texts(none, held_out),
        mixing.mix_sources(none),
        sharding.shuffle_into_shards(none),
        language_id.identify_languages(none, held_out),
        page_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")),
        vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert found.collect() == []
