"""Repairing the turn order of conversations at the least cost.

Every row of a conversation becomes a symbol for its role and fault. Re-Pair gives pairs of symbols that
recur across conversations a symbol of their own; such a rule gets one matrix with the cheapest edits
between any two states of the turn order, worked out once from the matrices of its two halves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
#: Rows whose conversations share one grammar, about.
ROWS_AT_ONCE = 20_000

#: States of the turn order: nothing yet, after the system message, after a user's turn, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}

#: Cheapest edits by state before and after: cost, then one letter per edit; the ASCII-least of equal ones.
Matrix = dict[tuple[int, int], tuple[int, str]]


def times(first: Matrix, second: Matrix) -> Matrix:
    """Edits of two neighbouring stretches, cheapest over the state between them.

    Letters tell which rows they read, so of two equally cheap edits none begins with the other, and the
    least of a whole is made of the least of its parts.
    """
    best: Matrix = {}
    for (a, b), (cost, audit) in first.items():
        for (c, d), (more, rest) in second.items():
            if b == c:
                found = cost + more, audit + rest
                if (a, d) not in best or found < best[a, d]:
                    best[a, d] = found
    return best


def _inserted() -> Matrix:
    """No, one or two new turns; more would only repeat a state."""
    none: Matrix = {(s, s): (0, "") for s in NEXT}
    one: Matrix = {(s, to): (INSERT, "I") for s, to in NEXT.items()}
    found = dict(none)
    for more in (one, times(one, one)):
        found |= {k: v for k, v in more.items() if k not in found or v < found[k]}
    return found


def _row(symbol: str) -> Matrix:
    """Edits of one row, new turns before it included. ``x`` must go; capitals are truncated."""
    edits: Matrix = {(s, s): (DELETE, "D") for s in NEXT}
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        kept = {"s": {EMPTY: SYSTEM}, "u": {s: USER for s, to in NEXT.items() if to == USER}, "a": {USER: ASSISTANT}}
        for state, to in NEXT.items():
            edits[state, to] = (REROLE + extra, "R")
        for state, to in kept.get(symbol.lower(), {}).items():
            edits[state, to] = (extra, "K")
    return times(_inserted(), edits)


SYMBOLS = "xsuaoSUAO"  # o: any other role


class Grammar:
    """Re-Pair over many sequences: the most frequent pair of neighbours becomes a rule until none occurs twice."""

    def __init__(self, sequences: list[str]):
        self.matrices = [_row(s) for s in SYMBOLS]
        lengths = np.array([len(s) for s in sequences], np.int64)
        number = np.zeros(128, np.int64)
        number[[ord(s) for s in SYMBOLS]] = np.arange(len(SYMBOLS))
        symbols = number[np.frombuffer("".join(sequences).encode(), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), lengths)
        while len(symbols) > 1:
            pair = np.where(owner[1:] == owner[:-1], symbols[:-1] << 32 | symbols[1:], -1)
            values, counts = np.unique(pair[pair >= 0], return_counts=True)
            if not len(values) or counts.max() < 2:
                break
            rule = values[counts.argmax()]
            at = np.flatnonzero(pair == rule)
            if rule >> 32 == rule & 0xFFFFFFFF:  # in a run of one symbol, every other pair
                run = np.cumsum(np.append(True, np.diff(at) > 1)) - 1
                at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
            symbols[at] = len(self.matrices)
            self.matrices.append(times(self.matrices[rule >> 32], self.matrices[rule & 0xFFFFFFFF]))
            symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
        self.symbols = np.split(symbols, np.searchsorted(owner, np.arange(1, len(sequences))))

    def cheapest(self, sequence: int) -> tuple[int, str]:
        """Cost and letters of the cheapest edits that leave nothing or whole exchanges."""
        parts = [self.matrices[s] for s in self.symbols[sequence]]
        while len(parts) > 1:  # in halves, so that long conversations don't copy their letters again and again
            parts = [times(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole = times(parts[0], _inserted()) if parts else {(EMPTY, EMPTY): (0, "")}
        return min(v for k, v in whole.items() if k in ((EMPTY, EMPTY), (EMPTY, ASSISTANT)))


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation that the letters of ``audit`` lead to."""
    state, left, repaired = EMPTY, iter(rows), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
        repaired.append({"role": role if edit == "K" else ROLE[state], "text": text})
    return repaired


def _symbols(rows: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """One symbol per row, and how many rows have which fault; only the first fault of a row counts."""
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        role, text = row[0][:1], row[1].rstrip(SPACE)
        fault = "blank" if not text else "duplicate" if row in seen else "truncated" if text[-1] not in ".!?" else None
        seen.add(row)
        if fault:
            faults[fault] += 1
        known = role if role and role in "sua" else "o"
        symbols.append("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)
    return "".join(symbols), faults


def _repaired(rows: pa.Table) -> pa.RecordBatch:
    """Repair whole conversations, sorted by id and turn, with one grammar for all of them."""
    conversation = pa.concat_arrays(rows["conv_id"].chunks).dictionary_encode("encode").indices.to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(conversation)) + 1).tolist(), len(rows)]
    turns, texts = rows["turn"].to_pylist(), list(zip(rows["role"].to_pylist(), rows["text"].to_pylist()))
    groups = [texts[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    read = [_symbols(g) for g in groups]
    grammar, out = Grammar([s for s, _ in read]), []
    for number, (a, b, group, (_, faults)) in enumerate(zip(cuts[:-1], cuts[1:], groups, read)):
        known = {t for t in turns[a:b] if t is not None}
        initials = [role[:1] for role, _ in group]
        cost, audit = grammar.cheapest(number)
        out.append({"gaps": max(known) - min(known) + 1 - len(known) if known else 0, **faults,
                    "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:])),
                    "cost": cost, "audit": audit, "repaired": apply_edits(group, audit)})
    fields = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    fields += [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    found = pa.Table.from_pylist(out, pa.schema(fields))
    return found.add_column(0, "conv_id", rows["conv_id"].take(pa.array(cuts[:-1]))).combine_chunks().to_batches()[0]


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Turn every conversation into nothing or whole exchanges: perhaps a system message, then user and assistant in turn.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Rows are taken by turn,
    missing turns first, equal turns by role and text. A null role or text reads as one space; rows without a
    ``conv_id`` form one conversation. A row is blank, else a duplicate of an earlier row, else truncated (it
    doesn't end a sentence), else sound. Blank and duplicate rows go. Others may be kept, given the role that is
    due (3) or deleted (4), and turns without text may be added (3); a truncated row that stays costs 3 more.

    Returns one row per conversation: ``gaps`` in its turn numbers, rows with each fault, ``illegal`` neighbours,
    ``cost``, ``audit`` (one letter per edit: Keep, Rerole, Delete, Insert; the ASCII-least of the cheapest) and
    ``repaired``, the turns that result. A conversation is one value of that row, so it must fit a task's memory.
    """
    filled = rows.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    whole = filled.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            ids = batch.column(0)
            if size >= ROWS_AT_ONCE and batch.num_rows:
                # The conversation that was read last may go on in this batch.
                last = waiting[-1].column(0)[-1].as_py()
                cut = next((i for i in range(len(ids)) if ids[i].as_py() != last), None)
                if cut is not None:
                    yield _repaired(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                    waiting, size, batch = [], 0, batch.slice(cut)
            if batch.num_rows:
                waiting.append(batch)
                size += batch.num_rows
        if waiting:
            yield _repaired(pa.Table.from_batches(waiting))

    counts = StructType()
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        counts.add(name, "long")
    schema = StructType([filled.schema["conv_id"], *counts.fields]).add("audit", "string").add(
        "repaired", ArrayType(StructType().add("role", "string").add("text", "string")))
    return whole.mapInArrow(repair, schema)
