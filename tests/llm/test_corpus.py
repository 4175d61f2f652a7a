"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import language, queries, shingle_join, token_files
from ledgerlens.llm.backoff import score_texts
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.decontamination import find_benchmark_passages
from ledgerlens.llm.mixture import mix_sources, repeat_documents
from ledgerlens.llm.near_vectors import similar_vectors
from ledgerlens.llm.pieces import PieceEncoder
from ledgerlens.llm.shingle_join import similar_texts
from ledgerlens.llm.token_counts import token_counts
from ledgerlens.llm.url_reputation import judge_pages

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, id long, size long"  # the last two clash with names used inside


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(UPPER)) if w]


def _texts():
    """Unrelated texts, exact and near copies, a passage that texts share, and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7)))
    prose = lambda n: [word() for _ in range(n)]
    texts, passage = [], prose(60)
    for _ in range(12):
        text = prose(draw.randint(40, 300))
        texts += [text, text, [*text[:20], "Changed", *text[21:]]]
    for _ in range(6):
        texts.append([*prose(100), *passage, *prose(100)])
    chain = prose(200)  # each differs a little from the one before, so the ends are only linked through the others
    for i in range(8):
        texts.append(chain)
        chain = [*chain[:9 * i], word(), word(), *chain[9 * i + 2:]]
    texts = [" ".join(t) for t in texts]
    return [*texts, None, "", " \n\t ", "one", "one", "Two words", "two\nWORDS", "a b c", "Été été été", " ".join(prose(30_000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None, "é"][i % 4], -i, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(draw.randint(50, 200), draw.randint(50, 200)) for _ in range(90)] + [(300, 300)]
    want = _components({n for link in links for n in link}, links)
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n != 300}


def test_similar_texts(docs, texts, empty):
    sets = {i: {tuple(w[k:k + min(3, len(w))]) for k in range(max(1, len(w) - 2))} if (w := _words(t)) else set() for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(links) > 40
    assert similar_texts(empty).count() == 0


def test_large_groups_are_joined_in_parts(docs, spark, monkeypatch):
    """The same links come out when groups exceed what one task compares and one tree holds."""
    once = {r.doc_id: r.component_id for r in similar_texts(docs).collect()}
    monkeypatch.setattr(shingle_join, "COMPARED_SETS", 3)
    monkeypatch.setattr(shingle_join, "TREE_SETS", 2)
    assert {r.doc_id: r.component_id for r in similar_texts(docs).collect()} == once


def test_pipeline_drops_copies_with_two_changed_words(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [*words[:30], "new", *words[31:70], "new", *words[71:]]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words)))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_pipeline_keeps_documents_without_an_id(spark):
    rows = [(1, "some words that are here twice"), (2, "some words that are here twice"), (None, "some words that are here twice"), (3, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3]


def test_similar_texts_with_repeated_ids(docs, spark):
    once = {r.doc_id: r.component_id for r in similar_texts(docs).collect()}
    twice = [(r.doc_id, r.component_id) for r in similar_texts(docs.union(docs)).collect()]
    assert sorted(twice) == sorted([*once.items()] * 2)
    # Ids 1 and 3 have two texts each, and both share one passage with a third document.
    base = [[f"{k}w{i}" for i in range(100)] for k in "ab"]
    near = lambda words, at: " ".join([*words[:at], "new", *words[at + 1:]])
    rows = [(i, near(words, at)) for i, words in zip((1, 3), base) for at in (0, 99)] + [(i + 10, near(words, 50)) for i, words in zip((1, 3), base)]
    got = {r.doc_id: r.component_id for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 11: 1, 3: 3, 13: 3}


def test_similar_vectors(spark):
    draw = np.random.RandomState(3)
    rows = []
    for label in (1, 2):
        centres = draw.standard_normal((40, 16))
        for i in range(160):
            rows.append((len(rows), (centres[i % 40] + draw.standard_normal(16) * 0.1).tolist(), label))
    rows += [(len(rows) + i, v, l) for i, (v, l) in enumerate(
        [(rows[0][1], 1), (rows[0][1], None), (None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), ([1.0, 2.0], 1), ([], 1)])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, l in rows[:321]}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    want, count = _components([r[0] for r in rows], links), collections.Counter(itertools.chain(*links))
    assert got == {i: (count[i], want[i], want[i] == i) for i, _, _ in rows}
    assert len(links) > 100


def test_benchmark_passages(spark, docs, texts, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("10", " ".join(texts[0].split()[5:30]).upper()), ("9", texts[36].replace(" ", ", ")), ("short", "a-b"), ("none", "?!"), ("null", None), ("x", "été")]
    windows = collections.defaultdict(set)
    for name, text in items:
        words = word.findall((text or "").translate(UPPER))
        for k in range(max(0, len(words) - min(10, len(words)) + 1) if words else 0):
            windows[tuple(words[k:k + min(10, len(words))])].add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_passages(docs, benchmark)
    for row in found.collect():
        words, hit, names = word.findall((texts[row.doc_id] or "").translate(UPPER)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if met := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    names |= met
        assert (row.n_words, row["items"]) == (len(words), sorted(names))
        assert {i for s in row.spans for i in range(s.begin, s.end)} == hit
    assert found.where("size(spans) > 0").count() > 3
    nameless = spark.createDataFrame([(None, "lone words here"), ("b", "lone words here")], "item_id string, text string")
    assert find_benchmark_passages(spark.createDataFrame([(1, "Lone words here!")], "doc_id long, text string"), nameless).first()["items"] == ["", "b"]
    assert find_benchmark_passages(empty, benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("name, spaces_kept", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_encode_like_the_library(name, spaces_kept):
    draw, spec = random.Random(1), queries.tokenizer_json(name)
    parts = ["a", "B", "or", ".", "**_", "<", " ", "  ", "\n", "\t", "é", "́", "1", "'s", "<|endoftext|>", "$", "\x1c", " ", "中", "😀", "\r\n", "'", "ll"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(8000)]
    library, encoder = Tokenizer.from_str(spec), PieceEncoder(spec, spaces_kept)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    if not spaces_kept:
        ids, ends = encoder.encode(pa.array([*texts, None]))
        assert [x.tolist() for x in np.split(ids, ends[1:-1])] == [*want, []]
    assert encoder.lengths(texts, {" a": 1}) == [len(ids) for ids in want]


def test_token_files(spark, docs, texts, empty, scratch):
    spec = queries.tokenizer_json("word_bpe_49k.json")
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs, path, spec)
    got, start, every = {r.doc_id: r for r in token_files.document_digests(spark, path).collect()}, 0, []
    for i in sorted(texts):
        ids = np.array([*Tokenizer.from_str(spec).encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        every += ids.tolist()
    places = spark.createDataFrame([(-1,), (0,), (17,), (start // 2,), (start - 1,), (start,)], "position long")
    assert dict(token_files.tokens_at(spark, path, places).collect()) == {i: every[i] for i in (0, 17, start // 2, start - 1)}
    token_files.write_token_files(empty, path + "-empty", spec)
    assert token_files.document_digests(spark, path + "-empty").count() == 0


def test_directly_addressable_codes():
    ids = np.random.RandomState(0).randint(0, 2**32, 5000, dtype=np.uint64).astype(np.uint32) >> np.arange(5000).astype(np.uint32) % 32
    for some in (ids, ids[:1], ids[:0], ids[:512] & 255):
        codes = token_files.encode_ids(some)
        assert (token_files.decode_ids(codes) == some).all()
        assert (token_files.ids_at(codes, np.arange(len(some))[::-1]) == some[::-1]).all()


def test_token_counts(docs, texts, empty):
    library = Tokenizer.from_str(queries.tokenizer_json("byte_bpe_50k.json"))
    for row in token_counts(docs, queries.tokenizer_json("byte_bpe_50k.json")).collect():
        text = texts[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row) == (row.doc_id, len(text.encode()), n, n > 512)
    assert token_counts(empty, queries.tokenizer_json("byte_bpe_50k.json")).count() == 0


def test_scores(docs, texts, empty):
    words = {i: _words(t) for i, t in texts.items()}
    single = collections.Counter(w for ws in words.values() for w in ws)
    double = collections.Counter(p for ws in words.values() for p in zip(ws, ws[1:]))
    for row in score_texts(docs).collect():
        own = words[row.doc_id]
        one, two, want = collections.Counter(own), collections.Counter(zip(own, own[1:])), 0.0
        for before, w in zip([None, *own], own):
            if seen := double[before, w] - two[before, w]:
                want += np.log(seen / (single[before] - one[before]))
            else:
                want += np.log(max(single[w] - one[w], 0.5) / (single.total() - len(own))) + (np.log(0.4) if before else 0)
        assert row.n_words == len(own) and row.score == pytest.approx(want)
        assert (row.mean_score is None) == (not own)
    assert score_texts(empty).count() == 0


def test_mixture(docs, texts, empty):
    rows = mix_sources(docs).collect()
    size = {i: len(_words(t)) for i, t in texts.items()}
    sources = {r.source: r for r in rows}
    assert all(r["size"] == size[r.doc_id] and r.taken == r["size"] * r.repeats and 0 <= r.repeats <= 3 for r in rows)
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(size.values()))
    weights = {"a": 1, "b": 2, "é": 3, None: 1}
    level = min(r.target / weights[s] for s, r in sources.items() if r.target < 3 * r.source_size - 1e-6)
    for s, r in sources.items():
        assert r.target == pytest.approx(min(3 * r.source_size, weights[s] * level))
        largest = max(x["size"] for x in rows if x.source == s)
        assert abs(sum(x.taken for x in rows if x.source == s) - r.target) <= largest
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect()), key=str)
    copies = collections.Counter(r.doc_id for r in repeat_documents(docs, mix_sources(docs)).collect())
    assert copies == {r.doc_id: r.repeats for r in rows if r.repeats}
    assert mix_sources(empty).count() == 0


def test_languages(spark, empty):
    draw = random.Random(4)
    stems = {"xx": "lomi sanu teka".split(), "yy": "grrt kschp ztrv".split()}
    rows = [(i, " ".join(draw.choice(stems[lang]) + draw.choice("aeiou") for _ in range(draw.randint(3, 60))), lang)
            for i, lang in enumerate(["xx", "yy"] * 150)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "123 $$$", "xx"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0, True) for i in (900, 901, 902))
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_page_verdicts(spark):
    urls = ["http://A.Example.NET/en/x?q", "https://example.com/de/", "http://org/fr/a", "http://m.site.org/fr", "no scheme", None, "http://x.net", "ftp://b.net?x/y"]
    bad_host = [(100 + i, f"http://bad.test/{i}", 1) for i in range(60)]
    good = [(200 + i, f"http://h{i % 9}.good.info/{i}", 0) for i in range(90)]
    pages = spark.createDataFrame([*[(i, u, None) for i, u in enumerate(urls)], *bad_host, *good], "page_id long, url string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, F.col("bad") == 1, queries.URL_RULES).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.com", "/de/", "example.com/de/", "block"),
        ("org", "/fr/a", "org/fr/", "allow"), ("m.site.org", "/fr", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("x.net", "", None, "allow"), ("b.net", "", None, "allow")]
    assert {got[i][3] for i, _, _ in bad_host} == {"block"} and {got[i][3] for i, _, _ in good} == {"allow"}
    assert judge_pages(pages.limit(0), F.col("bad") == 1, {}).count() == 0


def test_new_hosts_are_judged_like_their_domain(spark):
    """Made-up hosts: each of two domains and one suffix has many bad pages, other domains have good ones."""
    bad = [f"http://h{i % 7}.{name}/{i}" for i in range(210) for name in ("bad.test", "10.1.2.3", "shop.com.mx")]
    good = [f"http://h{i % 9}.{name}/{i}" for i in range(210) for name in ("good.info", "fine.org", "news.com.au")]
    new = {"http://new.bad.test/": "block", "http://other.test:80/": "block", "http://new.good.info/": "allow", "http://9.9.2.3/": "allow",
           "http://a.com.mx/": "block", "http://new.example/": "allow"}
    rows = [*[(u, 1) for u in bad], *[(u, 0) for u in good], *[(u, None) for u in new]]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, bad int")
    got = judge_pages(pages, F.col("bad") == 1, {}, two_label_suffixes=["com.mx", "com.au"]).where(f"page_id >= {len(rows) - len(new)}")
    assert {list(new)[r.page_id - len(rows) + len(new)]: r.verdict for r in got.collect()} == new
