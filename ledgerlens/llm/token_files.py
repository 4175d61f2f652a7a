"""Token ids in files of directly addressable codes.

Ids are cut into bytes, lowest first. The first level holds the lowest byte of every id with one
bit that says whether the id goes on; the next level holds the next byte of those that do, and so
on. A rank directory over the bits finds an id's place in the next level, so any token can be read
without decoding the ones before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import piece_encoder

#: Ids in one row of the files: the unit that a reader fetches.
SEGMENT_TOKENS = 1 << 18
#: Bits between two entries of a rank directory.
_BLOCK = 512
_MAGIC = 0x31434144
_TEXTS_AT_ONCE = 1024

SEGMENT_SCHEMA = ("part int, segment int, first long, n_tokens long, "
                  "doc_ids array<long>, doc_tokens array<long>, codes binary")


def encode_ids(ids: np.ndarray) -> bytes:
    """One segment: a header (magic number, levels, ids on each level), then each level's bytes,
    continuation bits and rank directory; the highest level has no bits, as nothing follows it."""
    ids = np.asarray(ids, np.uint32)
    levels, sizes = [], []
    while True:
        rest = ids >> np.uint32(8)
        goes_on = rest > 0
        sizes.append(len(ids))
        levels.append((ids & np.uint32(255)).astype(np.uint8).tobytes())
        if not goes_on.any():
            break
        bits = np.packbits(np.pad(goes_on, (0, -len(goes_on) % _BLOCK)), bitorder="little")
        ones = np.bitwise_count(bits).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.uint32)
        levels += [bits.tobytes(), (np.cumsum(ones, dtype=np.uint32) - ones).tobytes()]
        ids = rest[goes_on]
    return np.array([_MAGIC, len(sizes), *sizes], "<u4").tobytes() + b"".join(levels)


def _levels(codes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]]:
    magic, n = np.frombuffer(codes, "<u4", 2)
    if magic != _MAGIC:
        raise ValueError("not a segment of directly addressable codes")
    sizes = np.frombuffer(codes, "<u4", n, 8)
    at = 8 + 4 * int(n)
    for level, size in enumerate(map(int, sizes)):
        chunk = np.frombuffer(codes, np.uint8, size, at)
        at += size
        if level == n - 1:
            yield chunk, None, None
            return
        blocks = -(-size // _BLOCK)
        bits = np.frombuffer(codes, np.uint8, blocks * _BLOCK // 8, at)
        at += len(bits)
        yield chunk, bits, np.frombuffer(codes, "<u4", blocks, at)
        at += 4 * blocks


def decode_ids(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    out, where = None, None
    for level, (chunk, bits, _) in enumerate(_levels(codes)):
        if out is None:
            out, where = chunk.astype(np.uint32), np.arange(len(chunk))
        else:
            out[where] |= chunk.astype(np.uint32) << np.uint32(8 * level)
        if bits is not None:
            where = where[np.unpackbits(bits, count=len(chunk), bitorder="little").astype(bool)]
    return out


def ids_at(codes: bytes, positions: np.ndarray) -> np.ndarray:
    """The ids at some positions of a segment, read through the rank directories alone."""
    at = np.asarray(positions, np.int64)
    out, live = np.zeros(len(at), np.uint32), np.arange(len(at))
    for level, (chunk, bits, ranks) in enumerate(_levels(codes)):
        out[live] |= chunk[at].astype(np.uint32) << np.uint32(8 * level)
        if bits is None:
            break
        on = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
        live, at = live[on], at[on]
        block = bits.reshape(-1, _BLOCK // 8)[at // _BLOCK]
        inside = np.unpackbits(block, axis=1, bitorder="little")
        before = np.arange(_BLOCK) < (at % _BLOCK)[:, None]
        at = ranks[at // _BLOCK].astype(np.int64) + np.count_nonzero(inside & before, axis=1)
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write their ids, in ascending id order, as a Parquet table of segments.

    ``tokenizer_json`` is the text of a tokenizer file that drops white space. ``end_id`` closes
    every document; a null text is an empty one. A null id sorts first; rows that share an id are
    all written, ordered by text. A segment holds whole documents, so one document longer than a
    segment makes a segment of its own.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], np.uint32)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(spec.value, False), TaskContext.get().partitionId()
        ids: list[int | None] = []
        held: list[np.ndarray] = []
        counts: list[int] = []
        segment = first = size = 0

        def close() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "first": pa.array([first], pa.int64()), "n_tokens": pa.array([len(tokens)], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "doc_tokens": pa.array([counts], pa.list_(pa.int64())),
                "codes": pa.array([encode_ids(tokens)], pa.binary())})

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part_of = batch.slice(at, _TEXTS_AT_ONCE)
                tokens, offsets = encoder.encode(part_of.column(1))
                for name, code in zip(part_of.column(0).to_pylist(), np.split(tokens, offsets[1:-1])):
                    ids.append(name)
                    held += [code, end]
                    counts.append(len(code) + 1)
                    size += len(code) + 1
                    if size >= SEGMENT_TOKENS:
                        yield close()
                        segment, first, size, ids, held, counts = segment + 1, first + size, 0, [], [], []
        if held:
            yield close()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(F.col("id").asc_nulls_first())
     .sortWithinPartitions(F.col("id").asc_nulls_first(), F.col("text").asc_nulls_first())
     .mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a written folder with ``start``: how many ids all earlier segments hold."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each written part, so the window and the broadcast stay as small as the list of files.
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")))
    return segments.join(F.broadcast(parts.select("part", "before")), "part").withColumn("start", F.col("before") + F.col("first"))


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """For every document of written files: ``start`` (ids before it), ``n_tokens`` and the CRC-32 of its ids."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["codes"]).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                begins = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(begins + row["start"], pa.int64()),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)], pa.int64())})

    return (read_segments(spark, path).select("start", "doc_ids", "doc_tokens", "codes")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """Ids at the corpus-wide places in column ``position``; places outside the corpus give no row."""
    step = SEGMENT_TOKENS
    segments = read_segments(spark, path).withColumn("end", F.col("start") + F.col("n_tokens"))
    spread = segments.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("start") / step), F.floor((F.col("end") - 1) / step))))
    wanted = (positions.select(F.col("position").cast("long")).where("position >= 0").distinct()
              .withColumn("cell", F.floor(F.col("position") / step)))
    hits = (spread.join(wanted, "cell").where("position >= start and position < end")
            .groupBy("part", "segment", "start").agg(F.collect_set("position").alias("positions")))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.array(row["positions"], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "position": pa.array(at, pa.int64()),
                    "token_id": pa.array(ids_at(row["codes"], at - row["start"]).astype(np.int64), pa.int64())})

    return (hits.join(segments.select("part", "segment", "codes"), ["part", "segment"])
            .select("start", "positions", "codes").mapInArrow(read, "position long, token_id long"))
