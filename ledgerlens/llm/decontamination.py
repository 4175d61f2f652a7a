"""Finding benchmark passages in training texts with an FM-index per shard.

Each shard of texts becomes a sequence of word numbers. Its suffixes are sorted once; the word before
each suffix, held in a wavelet matrix, lets a phrase be searched from its last word to its first, in
time that does not depend on the shard's size. Occurrences are located by walking back to a suffix
whose position was kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ledgerlens.llm.text import ALPHANUMERIC, word_hashes

WINDOW = 10
#: Every such suffix position is kept; others are found by walking back.
SAMPLE_EVERY = 8
#: Words of one index, about; longer texts have an index of their own.
SHARD_WORDS = 1 << 20
#: Benchmark words searched for in one pass over the texts.
PHRASE_WORDS = 4_000_000


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order; the sequence ends with a symbol that occurs nowhere else."""
    _, rank = np.unique(sequence, return_inverse=True)
    rank = rank.astype(np.int64)
    order = np.argsort(rank, kind="stable")
    step, n = 1, len(sequence)
    # Suffixes still tied are sorted again by the rank of what follows; the others have their place.
    while True:
        sorted_rank = rank[order]
        new = np.ones(n, bool)
        new[1:] = sorted_rank[1:] != sorted_rank[:-1]
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order
        at = order[tied]
        follows = rank[np.minimum(at + step, n - 1)]
        by = np.lexsort((follows, sorted_rank[tied]))
        order[tied] = at[by]
        group, next_rank = sorted_rank[tied][by], follows[by]
        begins = np.ones(len(tied), bool)
        begins[1:] = (group[1:] != group[:-1]) | (next_rank[1:] != next_rank[:-1])
        # A group's rank is the place of its first suffix, so ranks already final stay comparable.
        place = np.maximum.accumulate(np.where(begins, tied, 0))
        first = np.flatnonzero(new)
        rank[order[first]] = first
        settled = np.flatnonzero(alone)
        rank[order[settled]] = settled
        rank[order[tied]] = place
        step *= 2


class WaveletMatrix:
    """Ranks of any symbol in a sequence: one bit vector per binary digit, with counts of ones before each place."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = (sequence >> bit) & 1 > 0
            before = np.zeros(len(sequence) + 1, np.int32)
            np.cumsum(one, out=before[1:])
            zeros = len(sequence) - int(before[-1])
            self.levels.append((bit, before, zeros))
            sequence = np.concatenate([sequence[~one], sequence[one]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        low = np.zeros_like(places)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 > 0
            places = np.where(one, zeros + before[places], places - before[places])
            low = np.where(one, zeros + before[low], low - before[low])
        return places - low

    def at(self, places: np.ndarray) -> np.ndarray:
        """The symbols at some places."""
        found = np.zeros_like(places)
        for bit, before, zeros in self.levels:
            one = before[places + 1] > before[places]
            found |= one.astype(found.dtype) << bit
            places = np.where(one, zeros + before[places], places - before[places])
        return found


class PhraseIndex:
    """FM-index of a sequence of symbols from 1 to ``highest``; 0 is added as its end."""

    def __init__(self, sequence: np.ndarray, highest: int):
        text = np.append(sequence, 0).astype(np.int64)
        order = suffix_order(text)
        bits = highest.bit_length()
        self.previous = WaveletMatrix(text[order - 1], bits)
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=(1 << bits) + 1))])
        self.kept = order % SAMPLE_EVERY == 0
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        self.positions = order[self.kept]
        self.size = len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase; ``phrases`` has one row per phrase of equal length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[live]
            low[live] = self.begins[symbol] + self.previous.rank(symbol, low[live])
            high[live] = self.begins[symbol] + self.previous.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk back until one whose position was kept."""
        found, walked = np.zeros(len(suffixes), np.int64), np.zeros(len(suffixes), np.int64)
        live, at = np.arange(len(suffixes)), suffixes
        while len(live):
            here = self.kept[at]
            found[live[here]] = self.positions[self.kept_before[at[here]]] + walked[live[here]]
            live, at = live[~here], at[~here]
            symbol = self.previous.at(at)
            at = self.begins[symbol] + self.previous.rank(symbol, at)
            walked[live] += 1
        return found


class Phrases:
    """Distinct search windows of benchmark items, as rows of word hashes grouped by length."""

    def __init__(self, items: list[tuple[str, str | None]]):
        words, ends = word_hashes(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
        self.words, numbers = np.unique(words, return_inverse=True)
        numbers = numbers.reshape(-1) + 2  # 1 stands for any other word
        windows: dict[int, dict[bytes, list[str]]] = {}
        for (name, _), a, b in zip(items, ends[:-1], ends[1:]):
            n = min(WINDOW, int(b - a))
            for i in range(a, b - n + 1 if n else a):
                windows.setdefault(n, {}).setdefault(numbers[i:i + n].tobytes(), []).append(name)
        self.windows = {n: (np.array([np.frombuffer(k, numbers.dtype) for k in found]).reshape(-1, n), list(map(sorted, map(set, found.values()))))
                        for n, found in windows.items()}
        self.shortest = min(self.windows, default=WINDOW)

    def hits(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """Spans of words (begin, end, items) that equal a window, within single texts."""
        if not self.windows or not len(words):
            return
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        symbols = np.where(self.words[place] == words, place + 2, 1)
        # Only runs of benchmark words can hold a window. Runs that are long enough go into the index,
        # each closed by the symbol for other words; a run ends with its text.
        known = symbols > 1
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        edges = ends[ends < len(words)]
        begins[edges] = known[edges]
        start = np.flatnonzero(begins)
        run = np.cumsum(begins)[known] - 1
        length = np.bincount(run, minlength=len(start))
        start, length = start[length >= self.shortest], length[length >= self.shortest]
        if not len(start):
            return
        at = np.cumsum(length + 1) - (length + 1)
        sequence, origin = np.ones(int((length + 1).sum()), np.int64), np.zeros(int((length + 1).sum()), np.int64)
        inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        origin[np.repeat(at, length) + inside] = np.repeat(start, length) + inside
        sequence[np.repeat(at, length) + inside] = symbols[np.repeat(start, length) + inside]
        index = PhraseIndex(sequence, len(self.words) + 1)
        for n, (rows, names) in self.windows.items():
            low, high = index.search(rows)
            count = high - low
            phrase = np.repeat(np.arange(len(rows)), count)
            suffix = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            for p, begin in zip(phrase, origin[index.locate(suffix)]):
                yield int(begin), int(begin) + n, names[p]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Phrases]:
    """Benchmark items in blocks of bounded size, so that no more than one block is held at a time."""
    held, size = [], 0
    for row in benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), text_col).where(f"{text_col} is not null").toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1]) // 4 + 1
        if size > PHRASE_WORDS:
            yield Phrases(held)
            held, size = [], 0
    yield Phrases(held)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", whole_rows: bool = False) -> DataFrame:
    """Words of every text that lie in a passage shared with a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z. A passage is any
    ten consecutive words of an item, or the whole item if it is shorter; an item without words matches
    nothing, and an item without an id has an empty one. Returns per row: the id (with ``whole_rows`` a struct ``row`` of all columns), ``n_words``, ``spans`` (merged half-open ranges of word numbers to
    remove) and ``items`` (the items met, sorted as text). A null text has no words. Repeated rows are
    each returned.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(benchmark, item_col, item_text_col)]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = word_hashes(batch.column(1), ALPHANUMERIC)
            spans, items = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            first = 0
            while first < batch.num_rows:
                last = int(np.searchsorted(ends, ends[first] + SHARD_WORDS, side="right")) - 1
                last = min(max(last, first + 1), batch.num_rows)
                shard_ends = ends[first:last + 1] - ends[first]
                for block in blocks:
                    for begin, end, names in block.value.hits(words[ends[first]:ends[last]], shard_ends):
                        row = int(np.searchsorted(shard_ends, begin, side="right")) - 1
                        spans[first + row].append((begin - int(shard_ends[row]), end - int(shard_ends[row])))
                        items[first + row].update(names)
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends), pa.int64()),
                 pa.array([[{"begin": a, "end": b} for a, b in merge_spans(s)] for s in spans],
                          pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(s) for s in items], pa.list_(pa.string()))],
                ["id", "n_words", "spans", "items"])

    texts = docs.select((F.struct("*") if whole_rows else F.col(id_col)).alias("id"), F.col(text_col).alias("text"))
    spans_type = ArrayType(StructType().add("begin", "long").add("end", "long"))
    schema = StructType().add(texts.schema["id"]).add("n_words", "long").add("spans", spans_type).add("items", ArrayType(StringType()))
    return texts.mapInArrow(search, schema).withColumnRenamed("id", "row" if whole_rows else id_col)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that overlap or touch, joined."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(set(spans)):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((begin, end))
    return merged
