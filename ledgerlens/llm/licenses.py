"""Finding license wording in texts with templates whose optional and replaceable regions become one automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerlens.llm.text import ALPHANUMERIC, word_hashes

_MARKUP = re.compile(r"(\[)|(\])|\{(\d+)-(\d+)\}|\{([^}]*)\}|([^\[\]{}]+)")
#: Moves of the automaton remembered by one task; beyond that it starts to learn them anew.
_MOVES_KEPT = 1 << 18
_ANY = None


class TemplateAutomaton:
    """All templates as one automaton over word numbers; its deterministic moves are worked out when first met.

    A template is a row of steps, each reading one word. Optional regions are jumps over steps, so the
    state "before step i" also stands for the states that its jumps lead to.
    """

    def __init__(self, templates: Sequence[str]):
        self.steps: list[frozenset[int] | None] = []  # the word numbers a step takes, or any word
        self.jumps: dict[int, set[int]] = {}
        self.accepts: dict[int, int] = {}
        self.words = np.empty(0, np.uint64)
        parsed = [self._parse(t) for t in templates]
        self.words = np.unique(np.concatenate([np.empty(0, np.uint64), *(h for steps, _ in parsed for h in steps if h is not _ANY)]))
        starts = []
        for number, (steps, jumps) in enumerate(parsed):
            first = len(self.steps)
            starts.append(first)
            self.steps += [s if s is _ANY else frozenset((np.searchsorted(self.words, s) + 1).tolist()) for s in steps]
            for a, b in jumps:
                self.jumps.setdefault(first + a, set()).add(first + b)
            self.accepts[len(self.steps)] = number
            self.steps.append(frozenset())  # the end of the template reads nothing
        self.start = self._closed(starts)
        if any(self.steps[s] is _ANY or s in self.accepts for s in self.start):
            raise ValueError("a template must begin with wording")
        self.moves: dict[tuple[frozenset[int], int], tuple[frozenset[int], tuple[int, ...]]] = {}
        # Which two words can open a match: nearly all places of a text are ruled out by them at once.
        self.opens = np.zeros((len(self.words) + 1, len(self.words) + 1), bool)
        for a in {w for s in self.start for w in self.steps[s]}:
            state, found = self.move(self.start, a)
            self.opens[a] = [bool(found or any(self.move(state, b))) for b in range(len(self.words) + 1)]

    @staticmethod
    def _parse(template: str) -> tuple[list[np.ndarray | None], list[tuple[int, int]]]:
        steps, jumps, opened = [], [], []
        words = lambda text: word_hashes(pa.array([text]), ALPHANUMERIC)[0]
        for begin, end, least, most, choice, wording in _MARKUP.findall(template):
            if begin:
                opened.append(len(steps))
            elif end:
                jumps.append((opened.pop(), len(steps)))
            elif most:
                stop = len(steps) + int(most)
                jumps += [(at, stop) for at in range(len(steps) + int(least), stop)]
                steps += [_ANY] * int(most)
            elif choice:
                steps.append(words(choice.replace("|", " ")))
            else:
                steps += np.split(words(wording), range(1, len(words(wording)))) if len(words(wording)) else []
        if opened:
            raise ValueError(f"an optional region never ends: {template!r}")
        return steps, jumps

    def _closed(self, states: Iterable[int]) -> frozenset[int]:
        reached, waiting = set(), list(states)
        while waiting:
            state = waiting.pop()
            if state not in reached:
                reached.add(state)
                waiting += self.jumps.get(state, ())
        return frozenset(reached)

    def move(self, states: frozenset[int], word: int) -> tuple[frozenset[int], tuple[int, ...]]:
        """The states after one more word, and the templates that are complete with it."""
        known = self.moves.get((states, word))
        if known is None:
            taken = self._closed(s + 1 for s in states if self.steps[s] is _ANY or word in self.steps[s])
            complete = tuple(sorted(self.accepts[s] for s in taken if s in self.accepts))
            known = frozenset(s for s in taken if s not in self.accepts), complete
            if len(self.moves) >= _MOVES_KEPT:
                self.moves.clear()
            self.moves[states, word] = known
        return known

    def matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, template, begin and end of every match; ``ends`` cuts the words into texts.

        From each beginning the longest match of a template counts, unless an earlier match of it reaches as far.
        """
        if not len(words) or not len(self.words):
            return
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        numbers = np.where(self.words[place] == words, place + 1, 0)
        follows = np.append(numbers[1:], 0)
        edges = ends[1:-1]
        follows[edges[edges > 0] - 1] = 0
        begins = np.flatnonzero(self.opens[numbers, follows])
        owners = np.searchsorted(ends, begins, side="right") - 1
        reached: dict[tuple[int, int], int] = {}
        for begin, owner in zip(begins.tolist(), owners.tolist()):
            states, at, stop, longest = self.start, begin, int(ends[owner + 1]), {}
            while states and at < stop:
                states, complete = self.move(states, int(numbers[at]))
                at += 1
                longest.update(dict.fromkeys(complete, at))
            for template, end in longest.items():
                if end > reached.get((owner, template), 0):
                    reached[owner, template] = end
                    yield owner, template, begin - int(ends[owner]), end - int(ends[owner])


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places where the wording of a template stands in a text.

    ``templates`` holds labels and templates, written as ``license_templates`` describes; a label may have
    several. All words outside optional and replaceable regions must be there, in order and unchanged.
    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.

    Returns per row the id, ``n_words`` and ``found``: label, begin and end (half-open, in words from 0) of
    every match, in order. Null and empty texts have no words and no matches; repeated rows are each returned.
    """
    labels = [label for label, _ in templates]
    automaton = TemplateAutomaton([text for _, text in templates])
    found_type = ArrayType(StructType().add("label", "string").add("begin", "long").add("end", "long"))
    arrow_type = pa.list_(pa.struct([("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = word_hashes(batch.column(1), ALPHANUMERIC)
            found = [[] for _ in range(batch.num_rows)]
            for owner, template, begin, end in automaton.matches(words, ends):
                found[owner].append((begin, end, labels[template]))
            rows = [[{"label": c, "begin": a, "end": b} for a, b, c in sorted(set(f))] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends), pa.int64()), pa.array(rows, arrow_type)],
                                             ["id", "n_words", "found"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType().add(texts.schema["id"]).add("n_words", "long").add("found", found_type)
    return texts.mapInArrow(search, schema).withColumnRenamed("id", id_col)
