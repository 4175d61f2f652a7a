"""Scoring texts with a word n-gram model whose counts come from the corpus itself.

Documents are dealt into chunks. Each chunk lists its distinct n-grams once, cut into parts by hash;
each part adds up the counts of all chunks and hands the totals back, and the chunk scores its texts.
So a frequent n-gram travels once per chunk, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.llm.text import SPACED, column_runs, ngram_hashes, word_hashes

#: Bytes of text in a chunk and distinct n-grams in a part, about.
CHUNK_BYTES = 8 << 20
PART_NGRAMS = 2_000_000
BACKOFF = 0.4


def _ngrams(words: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that lie within one text, and the place of each one's last word."""
    if len(words) < n:
        return words[:0], np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    inside = owner[:len(words) - n + 1] == owner[n - 1:]
    return ngram_hashes(words, n)[inside] + np.uint64(n), np.flatnonzero(inside) + n - 1


def score_texts(docs: DataFrame, order: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stupid-backoff scores of whole texts under the counts of all other texts.

    Words are split at ASCII white space, A-Z read as a-z. A word scores the share of its n-gram's count in
    the count of the words before it; an n-gram found nowhere else backs off to a shorter one for a factor
    of 0.4, and a word found nowhere else counts as half an occurrence. A text's own counts are taken out
    first, so it cannot vouch for itself. Returns per row the id, ``n_words``, ``score`` (sum of natural
    logarithms) and ``mean_score`` (per word; null without words, as for null texts). Repeated texts
    vouch for each other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = max(1, math.ceil(n_bytes / CHUNK_BYTES))
    parts = max(1, math.ceil(n_bytes * order / 8 / PART_NGRAMS))
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("id", F.xxhash64("text")), F.lit(chunks)).cast("int")).repartition("chunk")

    def count(chunk: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words, ends = word_hashes(table.column("text"), SPACED)
        rows = {k: [] for k in ("part", "n", "chunk", "grams", "counts")}
        for n in range(1, order + 1):
            grams, counts = np.unique(_ngrams(words, ends, n)[0], return_counts=True)
            # Sorted n-grams fall into parts in order: a part is a range of hashes.
            edges = np.searchsorted((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(1, parts))
            for part, (g, c) in enumerate(zip(np.split(grams, edges), np.split(counts, edges))):
                if len(g):
                    for key, value in zip(rows, (part, n, chunk[0].as_py(), g.tobytes(), c.astype(np.uint32).tobytes())):
                        rows[key].append(value)
        return pa.table({"part": pa.array(rows["part"], pa.int32()), "n": pa.array(rows["n"], pa.int32()), "chunk": pa.array(rows["chunk"], pa.int32()),
                         "grams": pa.array(rows["grams"], pa.binary()), "counts": pa.array(rows["counts"], pa.binary())})

    counted = dealt.groupBy("chunk").applyInArrow(count, "part int, n int, chunk int, grams binary, counts binary")

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in column_runs(batches, ["n", "part"]):
            grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in run.column("grams")]
            counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in run.column("counts")])
            _, place = np.unique(np.concatenate(grams), return_inverse=True)
            totals = np.split(np.bincount(place, counts).astype(np.int64)[place], np.cumsum([len(g) for g in grams])[:-1])
            for i in range(0, len(totals), 64):
                yield pa.RecordBatch.from_arrays(
                    [run.column(c).combine_chunks().slice(i, 64) for c in ("chunk", "n", "part")]
                    + [pa.array([_narrow(t) for t in totals[i:i + 64]], pa.binary())], ["chunk", "n", "part", "totals"])

    totals = (counted.repartition("n", "part").sortWithinPartitions("n", "part")
              .mapInArrow(add, "chunk int, n int, part int, totals binary"))
    totals = written(totals, "ngram-totals")
    all_words = texts.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        words, ends = word_hashes(left.column("text"), SPACED)
        lengths = np.diff(ends)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        others = all_words - lengths[owner]
        found: list[np.ndarray] = []
        for n in range(1, order + 1):
            grams, last = _ngrams(words, ends, n)
            distinct, place = np.unique(grams, return_inverse=True)
            mine = right.filter(pa.compute.equal(right.column("n"), n)).sort_by("part")
            total = np.concatenate([np.zeros(0, np.int64), *[_widen(x.as_py()) for x in mine.column("totals")]])[place]
            _, own, times = np.unique(np.stack([owner[last], place]), axis=1, return_inverse=True, return_counts=True)
            count_ = np.zeros(len(words))
            count_[last] = total - times[own.reshape(-1)]
            found.append(count_)
        logs = np.log(np.maximum(found[0], 0.5)) - np.log(np.maximum(others, 1)) + (order - 1) * math.log(BACKOFF)
        shorter = np.zeros(len(words))
        for n in range(2, order + 1):
            shorter[1:] = found[n - 2][:-1]
            seen = found[n - 1] > 0
            logs[seen] = np.log(found[n - 1][seen]) - np.log(shorter[seen]) + (order - n) * math.log(BACKOFF)
        # Words with fewer words before them than the order asks for have nothing to back off from.
        place_in_text = np.arange(len(words)) - ends[:-1][owner]
        logs -= np.maximum(order - 1 - place_in_text, 0) * math.log(BACKOFF)
        sums = np.bincount(owner, logs, len(lengths))
        return pa.table({"id": left.column("id"), "n_words": pa.array(lengths, pa.int64()), "score": pa.array(sums)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, f"id {kind}, n_words long, score double")
            .withColumn("mean_score", F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words"))).withColumnRenamed("id", id_col))


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs; the first byte says how many."""
    width = 1 if counts.max() < 1 << 8 else 2 if counts.max() < 1 << 16 else 4 if counts.max() < 1 << 32 else 8
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def _widen(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"<u{counts[0]}", offset=1).astype(np.int64)
