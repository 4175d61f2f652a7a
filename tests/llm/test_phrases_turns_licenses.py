"""Collocations, conversation repair and license wording against brute-force versions, on made-up rows."""

import collections
import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import phrases
from ledgerlens.llm.conversations import Grammar, repair_conversations
from ledgerlens.llm.license_templates import LICENSE_NAMES, LICENSE_TEXTS
from ledgerlens.llm.licenses import TemplateAutomaton, find_licenses
from ledgerlens.llm.phrases import collocations, pack_filter, unmix, unpack_filter
from ledgerlens.llm.tables import written
from ledgerlens.llm.text import mix

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Collocations

def _collocations(rows, least, top):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = collections.defaultdict(list)
    for (lang, *p), a in frequent.items():
        inside = any(q[0] == lang and len(q) - 1 > len(p) and b >= a and any(list(q[i:i + len(p)]) == p for i in range(1, len(q)))
                     for q, b in frequent.items())
        if not inside:
            n = totals[lang]
            cuts = [(1000 * a * n // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out[lang].append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]], n))
    return sorted((lang, rank, p.decode(), -a, l, r, n, -score)
                  for lang, found in out.items() for rank, (score, a, p, l, r, n) in enumerate(sorted(found)[:top], 1))


def _prose(seed):
    draw = random.Random(seed)
    words = ["the", "The", "of", "été", "a", "x", "x", "river", "bank", "new", "york", "\x1fodd", "ß"]
    stock = ["new york stock exchange", "in spite of the", "x x x x x x x", "À la carte"]
    for i in range(400):
        text = "".join(draw.choice([*words, *words, *stock]) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(draw.randint(0, 60)))
        yield draw.choice(["en", "en", "EN", "fr", None, "und"]), text
    yield from [("en", None), ("xx", ""), ("en", " .,\n"), (None, "lone"), ("en", "far " * 3000)]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_a_plain_count(spark, top):
    rows = list(_prose(3))
    docs = spark.createDataFrame([(lang, text, 1, "z") for lang, text in rows], "lang string, text string, n int, phrase string")
    got = [tuple(r) for r in collocations(docs.repartition(5), least=12, top=top).collect()]
    assert sorted(got) == _collocations(rows, 12, top)


def test_collocations_of_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([("en", None)], "lang string, text string")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_filters_lose_nothing(size):
    draw = np.random.default_rng(size)
    packed = draw.integers(0, 1 << 64, size * 40, np.uint64)
    assert (unmix(mix(packed)) == packed).all()
    values = np.unique(mix(packed))
    for part in range(8):
        mine = values[values >> np.uint64(61) == part]
        counts = draw.integers(1, 70_000, len(mine))
        if len(mine):
            back, back_counts = unpack_filter(pack_filter(mine, counts, 3), part, 3)
            assert (back == mine).all() and (back_counts == counts).all()


def test_few_blocks_of_words_share_a_file(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(phrases, "written", lambda *args: tables.append(written(*args)) or tables[-1])
    docs = spark.range(5, numPartitions=1).selectExpr("'en' AS lang", "repeat('a b ', 1600000) AS text")  # a block each
    found, _ = phrases.frequent_phrases(docs, longest=2)
    assert {r["phrase"]: r["n"] for r in found.collect()} == {"a": 8_000_000, "b": 8_000_000, "a b": 8_000_000, "b a": 7_999_995}
    per_file = [r["count"] for r in tables[0].groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 5 and max(per_file) <= phrases.FILE_BLOCKS


# Conversations

def _cheapest(rows):
    """Shortest path over rows read and roles written, least letters first."""
    seen, symbols = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        symbols.append((role[:1], not bare or (role, text) in seen, 3 * (bare[-1:] not in list(".!?"))))
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, written, out = heapq.heappop(waiting)
        if (at, written[-1:]) in done:
            continue
        done.add((at, written[-1:]))
        if at == len(rows) and written[-1:] in ("", "a"):
            return cost, audit, list(out)
        due = "a" if written[-1:] == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        steps = [(3, "I", at, due, (name, ""))]
        if at < len(rows):
            initial, must_go, extra = symbols[at]
            steps.append((4, "D", at + 1, "", None))
            if not must_go:
                steps.append((3 + extra, "R", at + 1, due, (name, rows[at][1])))
                if initial == due or initial == "s" and not written:
                    steps.append((extra, "K", at + 1, initial, rows[at]))
        for more, letter, then, role, turn in steps:
            heapq.heappush(waiting, (cost + more, audit + letter, then, written + role, out + ((turn,) if turn else ())))


def _talk(seed):
    """Made-up chat turns with every fault."""
    draw = random.Random(seed)
    for conv in range(300):
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", ["user", "assistant"][turn % 2], ["user", "assistant"][turn % 2], "system", "tool", None, ""])
            text = draw.choice(["Yes.", "No!", "Why? ", "cut off", "", " \n", None, f"Line {turn}.", f"Part {turn}"])
            for _ in range(draw.choice([1, 1, 1, 1, 2])):
                yield conv if conv else None, draw.choice([turn, turn, turn, turn + 3, None]), role, text
    for turn in range(3000):
        yield 900, turn, ["user", "assistant", "assistant"][turn % 3], f"Turn {turn}."


def test_repairs_are_the_cheapest(spark):
    rows = list(_talk(4))
    table = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    talks = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    found = {r["conv_id"]: r for r in repair_conversations(table.repartition(7)).collect()}
    assert found.keys() == talks.keys()
    for conv, talk in talks.items():
        talk.sort()
        turns = {t for known, t, _, _ in talk if known}
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(talk, talk[1:])]
        row = found[conv]
        cost, audit, repaired = _cheapest([t[2:] for t in talk])
        assert (row["cost"], row["audit"], [tuple(t) for t in row["repaired"]]) == (cost, audit, repaired)
        assert row["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in repaired))


def test_rows_have_one_fault_each(spark):
    # Made-up chat turns: sound, repeated, blank, cut off, and a repeated one that is also cut off.
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", " "), (1, 3, "user", "and"), (1, 4, "user", "and")]
    row = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (row["blank"], row["duplicate"], row["truncated"]) == (1, 2, 1)
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_grammar_shares_rules():
    grammar = Grammar(["uaua"] * 50 + ["", "u" * 64])
    assert len(grammar.matrices) < 20
    assert [grammar.cheapest(i)[0] for i in (0, 50, 51)] == [0, 0, 96]


# Licenses

@pytest.fixture(scope="module")
def licensed(spark):
    def scan(templates, texts):
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
        rows = find_licenses(docs.repartition(3), templates).collect()
        return {r["doc_id"]: (r["n_words"], [tuple(m) for m in r["found"]]) for r in rows}
    return scan


def test_templates_match_like_expressions(licensed):
    """Against regular expressions over words, from every beginning, the longest way to match."""
    draw = random.Random(8)
    templates = [("p", "a b"), ("q", "a [b [c]] a"), ("r", "b {1-3} c"), ("s", "a {b|c} {0-2} b [a]")]
    patterns = {"p": "a b ", "q": "a (b (c )?)?a ", "r": r"b (\w ){1,3}c ", "s": r"a (b|c) (\w ){0,2}b (a )?"}
    texts = ["".join(draw.choice("aabbccd") + " " for _ in range(draw.randint(0, 30))) for _ in range(300)]
    found = licensed(templates, [*texts, None, ""])
    for number, text in enumerate(texts):
        want = []
        for label, pattern in patterns.items():
            reached = 0
            for at in range(0, len(text), 2):
                # A pattern is greedy but may give up a longer match for an earlier choice, so every end is tried.
                ends = [e for e in range(at + 2, len(text) + 1, 2) if re.fullmatch(pattern, text[at:e])]
                if ends and max(ends) > reached:
                    reached = max(ends)
                    want.append((label, at // 2, reached // 2))
        assert sorted(found[number][1]) == sorted(want)
    assert found[300] == found[301] == (0, [])


def test_license_wording(licensed):
    full = next(t for label, t in LICENSE_TEXTS if label == "MIT" and len(t) > 500)
    held = re.sub(r"\{1-12\}", "Jane Doe and Contributors", re.sub(r"\s*\[[^\]]*\]", "", full))
    texts = [f"Copyright 2020.\n{held.upper()}. More.", held.replace("free of charge", "for a charge"),
             "Licensed under the Apache License, Version 2.0.", "the Apache-License; the general public\nlicense",
             "Distributed under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"]
    found = licensed(LICENSE_NAMES + LICENSE_TEXTS, texts)
    labels = [sorted({m[0] for m in found[i][1]}) for i in range(len(texts))]
    assert labels == [["MIT"], [], ["Apache-2.0", "apache"], ["apache", "gpl"], ["GPL-3.0", "gpl"]]
    assert found[0][1][0][1] == 2


def test_templates_begin_with_wording():
    for template in ("", "[a]", "{1-2} a", "[a b"):
        with pytest.raises(ValueError):
            TemplateAutomaton([template])
