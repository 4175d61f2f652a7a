"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Close vectors lie close on every random line. Vectors are brought together by coarse cells on a few
lines at a time, sorted along further lines, and two of them collide on a line when one lies in the
window centred on the other. Pairs that collide on enough lines are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import written
from ledgerlens.llm.text import column_runs, mix

#: Lines on which collisions are counted, and how many a pair may miss. A pair at the least cosine misses
#: one line in 80 with a window of 2.5 standard deviations, so more than three of 24 once in 4,000 pairs.
LINES = 24
MISSES = 3
WINDOW_DEVIATIONS = 2.5
#: Width of a cell in units of the projections' spread, and the share of pairs that no table may hold together.
CELL_WIDTH = 2.0
LOST = 0.001
#: Vectors of one cell that are compared in one go; fuller cells are cut into blocks compared pairwise.
BLOCK = 1024


def tables_for(vectors: int, cosine: float) -> tuple[int, int]:
    """Lines per cell and number of tables for so many vectors.

    Cells get finer as the vectors grow in number, which keeps them about equally full; the tables then
    make up for pairs parted by a cell's border. The chance to be parted is that of a pair at ``cosine``.
    """
    apart = math.sqrt(2 - 2 * cosine) * math.sqrt(2 / math.pi) / CELL_WIDTH
    lines = max(4, round(math.log(max(vectors, 2) / 512) / 0.75))
    together = (1 - min(apart, 0.9)) ** lines
    return lines, math.ceil(math.log(LOST) / math.log(1 - together)) if together < 1 else 1


@lru_cache(maxsize=8)
def _lines(dimensions: int, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.RandomState(seed)
    return drawn.standard_normal((dimensions, count)), drawn.uniform(0, CELL_WIDTH, count)


def _linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each of ``count`` places is connected with through the links ``a``-``b``."""
    low = np.arange(count)
    while True:
        new = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Cosines are taken in double precision. A vector that is null, empty or zero, or holds a null or
    non-finite component, is linked with nothing, nor is one with a null label or null id; vectors of
    different length are never compared. Returns one row per row of ``vectors``: the id, ``n_links``
    (other rows linked directly), ``component_id`` (smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own id). Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    classes = written(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).groupBy("label", "vector")
                      .agg(F.min("id").alias("head"), F.count("*").alias("copies")), "vector-classes")
    per_cell, tables = tables_for(classes.count(), cosine)
    half = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * cosine)

    def to_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                lists = part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                flat = lists.flatten().to_numpy()
                place = np.cumsum(lengths) - lengths
                for size in np.unique(lengths):
                    own = np.flatnonzero(lengths == size)
                    unit = flat[place[own][:, None] + np.arange(size)]
                    unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # so that squares stay in range
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    lines, shifts = _lines(int(size), per_cell * tables, 1)
                    steps = np.floor((unit @ lines + shifts) / CELL_WIDTH).astype(np.int64).view(np.uint64).reshape(len(own), tables, per_cell)
                    cells = np.full((len(own), tables), int(size), np.uint64)
                    for i in range(per_cell):
                        cells = mix(cells * np.uint64(3) + steps[:, :, i])
                    many = np.repeat(own, tables)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.tile(np.arange(tables, dtype=np.int32), len(own))), part.column(0).take(pa.array(many)),
                         pa.array(cells.reshape(-1).view(np.int64)), part.column(2).take(pa.array(many)), part.column(3).take(pa.array(many)),
                         pa.array([x for row in unit for x in [row.tobytes()] * tables], pa.binary()),
                         pa.array([x for row in cells for x in [row.tobytes()] * tables], pa.binary())],
                        ["table", "label", "cell", "head", "copies", "unit", "cells"])

    keys = ["table", "label", "cell"]
    placed = written(classes.select("label", "vector", "head", "copies").mapInArrow(
        to_cells, "table int, label string, cell long, head long, copies long, unit binary, cells binary"), "vector-cells")
    blocks = placed.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("head"), F.col("blocks")).cast("int")
    dealt = (placed.join(blocks, keys).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    pair = [*keys, "low", "high"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        work = 0
        for run in column_runs(batches, pair):
            held.append(run)
            work += run.num_rows ** 2
            if work > BLOCK ** 2:
                yield from _collisions(held, half, cosine)
                held, work = [], 0
        if held:
            yield from _collisions(held, half, cosine)

    found = written(dealt.select(*pair, "own", "head", "copies", "unit", "cells").repartition(*pair).sortWithinPartitions(*pair)
                    .mapInArrow(compare, "id long, links long, low long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, F.col("head") == F.col("id"), "left").drop("id").join(groups, F.col("head") == F.col("node"), "left")
             .select(F.col("label").alias("l"), F.col("vector").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "head").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.join(known, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def _collisions(runs: list[pa.Table], half: float, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each run: per vector the links found and the smallest vector connected with it."""
    by_size: dict[int, list[tuple[int, pa.Table]]] = {}
    for number, run in enumerate(runs):
        by_size.setdefault(len(run.column("unit")[0].as_buffer()) // 8, []).append((number, run))
    for size, members in by_size.items():
        table = pa.concat_tables([run for _, run in members]).combine_chunks()
        cell = np.repeat([number for number, _ in members], [run.num_rows for _, run in members])
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(-1, size)
        cells = np.frombuffer(b"".join(table.column("cells").to_pylist()), np.uint64).reshape(len(unit), -1)
        own, low, high, turn, head, copies = (table.column(c).to_numpy() for c in ("own", "low", "high", "table", "head", "copies"))
        across = low != high  # two blocks of a full cell: only pairs with one vector in each count here
        spots = unit @ _lines(size, LINES, 2)[0]
        pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        # A pair that misses few enough lines collides on one of the first ones, so those bring up all pairs.
        for line in range(MISSES + 1):
            along = spots[:, line] + cell * 1e3  # cells lie apart on the line
            order = np.argsort(along, kind="stable")
            ahead = np.searchsorted(along[order], along[order] + half, side="right") - np.arange(len(order)) - 1
            first = np.repeat(np.arange(len(order)), ahead)
            second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(ahead) - ahead, ahead)
            a, b = order[first], order[second]
            fresh = ~across[a] | (own[a] != own[b])
            for before in range(line):
                fresh &= np.abs(spots[a, before] - spots[b, before]) > half
            a, b, missed = a[fresh], b[fresh], np.full(int(fresh.sum()), line)
            for later in range(line + 1, LINES):
                missed += np.abs(spots[a, later] - spots[b, later]) > half
                left = missed <= MISSES
                a, b, missed = a[left], b[left], missed[left]
            for at in range(0, len(a), 50_000):
                x, y = a[at:at + 50_000], b[at:at + 50_000]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
                # The pair belongs to the first table that holds it together.
                shared = cells[x[near]] == cells[y[near]]
                near[near] = shared.argmax(axis=1) == turn[x[near]]
                pairs.append((x[near], y[near]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        if len(a):
            links = np.bincount(a, copies[b], len(head)) + np.bincount(b, copies[a], len(head))
            by_head = np.argsort(head, kind="stable")  # the smallest place is the smallest id
            place = np.empty(len(head), np.int64)
            place[by_head] = np.arange(len(head))
            lowest = head[by_head][_linked(len(head), place[a], place[b])[place]]
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(head[some]), pa.array(links[some].astype(np.int64)), pa.array(lowest[some])], ["id", "links", "low"])
