"""Token counts of whole texts by table lookup.

Lengths of the corpus' most frequent pieces are broadcast as one table of bounded size; pieces
outside it are encoded once per worker and remembered there. Pieces never travel between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import LONGEST, piece_encoder

#: Rows of the broadcast table, and pieces that the sketch behind it follows.
FREQUENT_PIECES = 20_000
SKETCH_PIECES = 200_000
#: Groups of tasks whose sketches are merged side by side, before one task merges a sketch of each group.
SKETCH_GROUPS = 64


def frequent_lengths(docs: DataFrame, tokenizer_json: str, text_col: str = "text",
                     k: int = FREQUENT_PIECES) -> dict[str, int]:
    """Token counts of the ``k`` most frequent space-separated pieces of all texts, found by a mergeable sketch.

    The sketch affects speed alone: a piece missing from the table is encoded by the worker.
    """
    pieces = docs.select(F.explode(F.split(text_col, " ")).alias("piece")).where(F.length("piece").between(1, LONGEST - 1))
    size = max(SKETCH_PIECES, 2 * int(k))
    groups = pieces.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("tasks")).agg(F.expr(f"approx_top_k_accumulate(piece, {size})").alias("sketch"))
    # Grouped by a constant, so that a table without pieces gives no row instead of merging nothing.
    merged = groups.groupBy(F.lit("all").alias("tasks")).agg(F.expr(f"approx_top_k_combine(sketch, {size})").alias("sketch"))
    found = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("top")).select("top.item").collect()
    spaced = [" " + row[0] for row in found]
    return dict(zip(spaced, piece_encoder(tokenizer_json, True).lengths(spaced, {})))


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``tokenizer_json`` is the text of a byte-level tokenizer file. A null text counts as empty:
    no bytes, no tokens. Rows are counted one by one, so repeated rows and ids stay as they are.
    """
    context = docs.sparkSession.sparkContext
    spec = context.broadcast(tokenizer_json)
    frequent = context.broadcast(frequent_lengths(docs, tokenizer_json, text_col))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(spec.value, True)
        table = frequent.value
        for batch in batches:
            column = batch.column(2)
            tokens = [n for at in range(0, len(column), 256)
                      for n in encoder.lengths(column.slice(at, 256).to_pylist(), table)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_col).alias("text"))
            .mapInArrow(count, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
