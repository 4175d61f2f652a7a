"""Joining texts whose sets of word n-grams have a high Jaccard similarity.

Sets are kept in one global order with rare n-grams first. Two similar sets must then share an n-gram
near their beginnings, which brings candidates together. Groups of candidates are stored in a prefix
tree; a set walks the tree once for all sets that begin alike and leaves a branch as soon as what
remains cannot reach the similarity any more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import written
from ledgerlens.llm.text import SPACED, column_runs, mix, ngram_hashes, word_hashes

#: Bytes of text for each counter that tells frequent n-grams from rare ones. With fewer counters, frequent ones
#: pass for rare and bring unrelated texts together, so their number, a power of two, follows the corpus.
BYTES_PER_COUNTER = 128
#: The fewest and the most counters. Each is one byte of a table that every worker holds, 32 MB at most.
COUNTERS = 1 << 20, 1 << 25
#: Sets sharing an n-gram whose signatures are compared in one task; larger groups go on without that test.
COMPARED_SETS = 2048
#: Sets that one prefix tree holds. Larger groups are dealt over several trees with a common first set.
TREE_SETS = 512

_SHARDS = 16
_HASH_BITS = np.uint64(58)


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Hashes of the distinct n-grams of every text, ascending. A shorter text is one n-gram as a whole."""
    words, ends = word_hashes(column, SPACED)
    for a, b in zip(ends[:-1], ends[1:]):
        yield np.unique(ngram_hashes(words[a:b], min(n, int(b - a)))) if b > a else words[:0]


def _frequency_table(docs: DataFrame, n: int) -> np.ndarray:
    """Binary magnitude of how many texts hold an n-gram, by counter, over all texts."""
    size = docs.agg(F.sum(F.octet_length(docs.columns[0]))).first()[0] or 0
    counted = min(max(1 << (size // BYTES_PER_COUNTER).bit_length(), COUNTERS[0]), COUNTERS[1])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(counted, np.uint32)
        for batch in batches:
            for grams in _chunks(_sets(batch.column(0), n)):
                np.add.at(counters, _counter(grams, counted), np.uint32(1))
        # One task's share of a counter needs no more than a byte: what exceeds it is frequent in any case.
        parts = np.split(np.minimum(counters, 255).astype(np.uint8), _SHARDS)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SHARDS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         ["shard", "counters"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in column_runs(batches, ["shard"]):
            total = np.zeros(counted // _SHARDS, np.int64)
            for row in run.column("counters"):
                total += np.frombuffer(row.as_buffer(), np.uint8)
            yield pa.RecordBatch.from_arrays([run.column("shard").chunk(0)[:1], pa.array(
                [np.frexp(total)[1].astype(np.uint8).tobytes()], pa.binary())], ["shard", "magnitudes"])

    found = (docs.mapInArrow(count, "shard int, counters binary").repartition(_SHARDS, "shard")
             .sortWithinPartitions("shard").mapInArrow(add, "shard int, magnitudes binary").collect())
    table = np.zeros((_SHARDS, counted // _SHARDS), np.uint8)
    for row in found:
        table[row["shard"]] = np.frombuffer(row["magnitudes"], np.uint8)
    return np.minimum(table.reshape(-1), 31)


def _counter(grams: np.ndarray, counted: int) -> np.ndarray:
    """The counter of each n-gram: its highest bits."""
    return (grams >> np.uint64(65 - counted.bit_length())).astype(np.int64)


def _chunks(sets: Iterator[np.ndarray], size: int = 1 << 20) -> Iterator[np.ndarray]:
    held, n = [], 0
    for grams in sets:
        held.append(grams)
        n += len(grams)
        if n > size:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


def _in_order(grams: np.ndarray, magnitudes: np.ndarray) -> np.ndarray:
    """The set in global order: as numbers that ascend from rare to frequent, then by hash."""
    rank = magnitudes[_counter(grams, len(magnitudes))].astype(np.uint64) << _HASH_BITS
    return np.sort(rank | (mix(grams) >> (np.uint64(64) - _HASH_BITS)))


def _needed(a: int, b: int, percent: int) -> int:
    """Fewest common n-grams of sets of sizes ``a`` and ``b`` that are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def signature(grams: np.ndarray) -> bytes:
    """One bit per place that n-grams are hashed to: whether an odd number fell there. Longer for larger sets.

    Every n-gram that only one of two sets holds changes one bit at most, so signatures that differ in
    many places prove that the sets do.
    """
    bits = max(64, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((mix(grams * np.uint64(7)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: tuple[int, int, int], b: tuple[int, int, int], percent: int) -> bool:
    """Whether sets given as (size, signature, its bits) can reach the similarity."""
    (size_a, sign_a, bits_a), (size_b, sign_b, bits_b) = a, b
    if 100 * min(size_a, size_b) < percent * max(size_a, size_b):
        return False
    while bits_a != bits_b:  # halve the longer one: places that fall together cancel out
        if bits_a > bits_b:
            bits_a >>= 1
            sign_a = (sign_a & ((1 << bits_a) - 1)) ^ (sign_a >> bits_a)
        else:
            bits_b >>= 1
            sign_b = (sign_b & ((1 << bits_b) - 1)) ^ (sign_b >> bits_b)
    return (sign_a ^ sign_b).bit_count() <= size_a + size_b - 2 * _needed(size_a, size_b, percent)


def _signed(sizes: pa.Array, signatures: pa.Array) -> list[tuple[int, int, int]]:
    return [(size, int.from_bytes(sign, "little"), 8 * len(sign)) for size, sign in zip(sizes.to_pylist(), signatures.to_pylist())]


class _Node:
    __slots__ = ("grams", "depth", "children", "ends", "shortest", "longest", "members")

    def __init__(self, grams: np.ndarray, depth: int):
        self.grams, self.depth = grams, depth  # depth: n-grams from the root to the end of this node
        self.children: dict[int, _Node] = {}
        self.ends: list[int] = []
        self.members: list[int] = []
        self.shortest, self.longest = 1 << 62, 0


class PrefixTree:
    """Sets in global order, each the path from the root to a node; equal beginnings are stored once.

    ``links`` joins a new set with those already held. Only links that connect sets not yet connected
    are returned, and branches whose sets are all connected with the new one are skipped.
    """

    def __init__(self, percent: int):
        self.percent, self.root, self.parent = percent, _Node(np.empty(0, np.uint64), 0), []

    def _find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def heads(self) -> list[int]:
        """For every set the first one that links lead to."""
        first: dict[int, int] = {}
        return [first.setdefault(self._find(i), i) for i in range(len(self.parent))]

    def links(self, grams: np.ndarray) -> list[int]:
        me, size, found = len(self.parent), len(grams), []
        self.parent.append(me)
        open_ = [(node, 0) for node in self.root.children.values()]
        while open_:
            node, common = open_.pop()
            if found and all(self._find(m) == self._find(me) for m in node.members):
                continue
            at = np.searchsorted(grams, node.grams)
            common += int((grams[np.minimum(at, size - 1)] == node.grams).sum())
            passed = int(np.searchsorted(grams, node.grams[-1], side="right"))
            most = common + min(size - passed, node.longest - node.depth)
            if most < _needed(size, node.shortest, self.percent):
                continue
            for other in node.ends:
                if common >= _needed(size, node.depth, self.percent) and self._find(other) != self._find(me):
                    self.parent[self._find(other)] = self._find(me)
                    found.append(other)
            open_.extend((child, common) for child in node.children.values())
        self._insert(grams, me)
        return found

    def _insert(self, grams: np.ndarray, me: int) -> None:
        node, at, size = self.root, 0, len(grams)
        while at < size:
            child = node.children.get(int(grams[at]))
            if child is None:
                child = _Node(grams[at:], size)
                node.children[int(grams[at])] = child
                at = size
            else:
                n = min(len(child.grams), size - at)
                same = child.grams[:n] == grams[at:at + n]
                n = n if same.all() else int(np.argmin(same))
                if n < len(child.grams):  # the paths part inside this node: cut it there
                    upper = _Node(child.grams[:n], child.depth - len(child.grams) + n)
                    upper.shortest, upper.longest, upper.members = child.shortest, child.longest, list(child.members)
                    child.grams = child.grams[n:]
                    upper.children[int(child.grams[0])] = child
                    node.children[int(grams[at])] = upper
                    child = upper
                at += n
            child.shortest, child.longest = min(child.shortest, size), max(child.longest, size)
            child.members.append(me)
            node = child
        node.ends.append(me)


def similar_texts(docs: DataFrame, percent: int = 90, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` hundredths.

    A text's set holds its distinct runs of ``n`` words (split at ASCII white space, A-Z read as a-z);
    a text with fewer words is one run as a whole. Null and empty texts have an empty set and are linked
    with nothing. Returns one row per row of ``docs``: the id, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to. Rows that share an id are one document to the links; a null id is
    never linked and keeps a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(_frequency_table(texts.select("text"), n))

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, firsts, signs = [], [], [], []
            for grams in _sets(batch.column(1), n):
                ordered = _in_order(grams, table.value)
                sizes.append(len(ordered))
                low, high = mix(ordered).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(ordered * np.uint64(5)), initial=0)
                prints.append(np.array([low, high], np.uint64).tobytes())
                signs.append(signature(ordered))
                # Similar sets have one of these first n-grams in common.
                firsts.append(ordered[:len(ordered) - _needed(len(ordered), -(-percent * len(ordered) // 100), percent) + 1].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(signs, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                ["id", "size", "print", "sign", "firsts"])

    sets = written(texts.mapInArrow(begin, "id long, size long, print binary, sign binary, firsts array<long>"), "shingle-sets")
    # Equal sets are one class from here on, represented by its smallest id.
    classes = written(sets.where("size > 0 and id is not null").groupBy("size", "print").agg(F.min("id").alias("head")), "shingle-classes")
    heads = classes.select(F.col("head").alias("id"), "print")
    # A row that is repeated as a whole counts once.
    single = lambda *columns: sets.join(heads, ["id", "print"], "left_semi").select("id", "print", *columns).dropDuplicates(["id", "print"])
    # Most rows of this join go through here, so they travel with size and place in one number.
    firsts = (single("size", "firsts").select("id", "size", F.posexplode("firsts").alias("place", "gram"))
              .select("gram", "id", (F.shiftleft("size", 32) + F.col("place")).alias("spot")).repartition("gram")
              .select("gram", "id", F.shiftright("spot", 32).alias("size"), F.col("spot").bitwiseAND(0xFFFFFFFF).cast("int").alias("place")))
    alike = Window.partitionBy("gram")
    by_size = alike.orderBy("size")
    near = F.coalesce(F.lead("size").over(by_size) * percent <= F.col("size") * 100, F.lit(False)) | F.coalesce(
        F.lag("size").over(by_size) * 100 >= F.col("size") * percent, F.lit(False))
    # An id can have several texts, which cancel out in one of the two sums but not in the other.
    who = F.xxhash64(F.expr("bit_xor(xxhash64(id))").over(alike), F.sum(F.hash("id").cast("long")).over(alike))
    shared = (firsts.withColumn("sets", F.count("*").over(alike)).withColumn("who", who).withColumn("near", near).where("near").drop("near"))
    # N-grams that the same sets share say the same; the first of them in the global order is enough.
    shared = written(shared.withColumn("one", F.min("gram").over(Window.partitionBy("sets", "who"))).where("gram = one")
                     .select("gram", "id", "size", "place", "sets"), "shared-shingles")

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in column_runs(batches, ["gram"]):
            group, passed = _signed(run.column("size"), run.column("sign")), set()
            for i, one in enumerate(group):  # by size, so that no later set is near enough once one is too large
                for j in range(i + 1, len(group)):
                    if 100 * one[0] < percent * group[j][0]:
                        break
                    if (i not in passed or j not in passed) and may_be_similar(one, group[j], percent):
                        passed |= {i, j}
            if passed:
                yield pa.RecordBatch.from_arrays([run.column("id").combine_chunks().take(pa.array(sorted(passed)))], ["id"])

    signs = single("size", "sign").select("id", "size", "sign")
    tested = (shared.where(F.col("sets") <= COMPARED_SETS).join(signs.drop("size"), "id").select("gram", "id", "size", "sign")
              .repartition("gram").sortWithinPartitions("gram", "size").mapInArrow(test, "id long"))
    candidates = written(tested.unionByName(shared.where(F.col("sets") > COMPARED_SETS).select("id")).distinct(), "shingle-candidates")
    firsts = written(shared.drop("sets").join(candidates, "id").withColumn("sets", F.count("*").over(alike))
                     .withColumn("first", F.min("id").over(alike)).where("sets > 1"), "candidate-shingles")

    # Every set joins the tree of its rarest shared n-gram; a large group fills several trees, all with its first set.
    own = firsts.groupBy("id").agg(F.min(F.struct("gram", "sets", "first")).alias("t")).select("id", "t.*")
    trees = F.ceil(F.col("sets") / TREE_SETS).cast("int")
    placed = own.select("id", "gram", F.explode(F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0), trees - 1))
                                                .otherwise(F.array(F.pmod(F.xxhash64("id"), trees).cast("int")))).alias("tree"))
    needed = texts.join(own.select("id"), "id").distinct()

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = [_in_order(grams, table.value).tobytes() for grams in _sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ordered, pa.binary())], ["id", "grams"])

    whole = written(needed.mapInArrow(full, "id long, grams binary"), "whole-sets")

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in column_runs(batches, ["gram", "tree"]):
            ids, tree = run.column("id").to_pylist(), PrefixTree(percent)
            for row in run.column("grams"):
                tree.links(np.frombuffer(row.as_buffer(), np.uint64))
            # Each set points to the first of those it is connected with, so few rounds join the trees later.
            links = [(i, ids[head]) for i, head in zip(ids, tree.heads()) if i != ids[head]]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    links = written(placed.join(whole, "id").repartition("gram", "tree").sortWithinPartitions("gram", "tree", "id")
                    .mapInArrow(walk, "a long, b long"), "shingle-links")
    links = _join_remaining(links, firsts, signs.join(candidates, "id"), whole, percent)
    groups = connected_components(links)
    found = classes.join(groups, F.col("head") == F.col("node"), "left").select(
        F.col("size").alias("s"), F.col("print").alias("p"), F.coalesce("component_id", "head").alias("component"))
    return (sets.join(found, (F.col("size") == F.col("s")) & (F.col("print") == F.col("p")) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def _join_remaining(links: DataFrame, firsts: DataFrame, signs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Add the links between sets that no tree held together.

    Candidates share one of their first n-grams, have sizes that allow the similarity, and are not yet
    connected. First one set of each connected group stands for it wherever the group's n-gram occurs,
    which joins the parts of large groups; then all pairs still apart are compared, by signature before
    their whole sets are fetched.
    """
    signs = written(signs, "signatures")

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (_signed(batch.column(f"size_{k}"), batch.column(f"sign_{k}")) for k in "ab")
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(x, y, percent) for x, y in zip(one, other)], pa.bool_()))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(common >= _needed(len(a), len(b), percent))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    def with_sides(pairs: DataFrame, side: DataFrame) -> DataFrame:
        for k in "ab":
            pairs = pairs.join(side.select(*[F.col(c).alias(k if c == "id" else f"{c}_{k}") for c in side.columns]), k)
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        likely = written(with_sides(pairs.distinct(), signs).mapInArrow(screen, "a long, b long"), "similar-signatures")
        return with_sides(likely, whole).select("a", "b", "grams_a", "grams_b").mapInArrow(compare, "a long, b long")

    def apart(links: DataFrame) -> DataFrame:
        """Places of the n-grams that still occur in more than one connected group."""
        groups = connected_components(links)
        placed = firsts.join(groups, F.col("id") == F.col("node"), "left").select(
            "gram", "id", "size", "place", F.coalesce("component_id", "id").alias("part"))
        mixed = placed.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        return written(placed.join(mixed.select("gram", "low"), "gram"), "shingles-apart")

    left = apart(links)
    if left.isEmpty():
        return links
    heads = left.groupBy("gram", "part", "low").agg(F.min("id").alias("a"))
    anchors = heads.where("part = low").select("gram", F.col("a").alias("b"))
    links = written(links.unionByName(verified(heads.where("part > low").join(anchors, "gram").select("a", "b"))), "shingle-links")
    left = apart(links)
    if left.isEmpty():
        return links
    one, other = (left.select("gram", *[F.col(c).alias(f"{c}_{k}") for c in ("id", "size", "place", "part")]) for k in "ab")
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    pairs = one.join(other, "gram").where(
        (F.col("part_a") < F.col("part_b")) & (rest * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b")))
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    return written(links.unionByName(verified(pairs)), "shingle-links")
