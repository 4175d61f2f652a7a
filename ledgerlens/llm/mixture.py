"""Mixing sources to target weights with thresholds on a hash instead of a sort.

Every document has a fixed hash. A source's share is filled by taking all documents whose hash lies
under a threshold, so a larger budget always contains a smaller one. The threshold comes from a
histogram of words over hash buckets; only the bucket in which the budget ends is looked at again,
in finer buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

#: A document's words: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits that one histogram tells apart, and histograms read one after another.
BUCKET_BITS = 12
ROUNDS = 4
#: Times that a document may be repeated.
MOST_REPEATS = 3


def _source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source with its size and target. The windows run over sources, not documents.

    Sharing by weight under a ceiling has a closed form: ordered by ceiling per weight, the first
    few sources stay at their ceiling and the rest share what is left by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    by_ceiling = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    upto, everything = by_ceiling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    shared = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
              .withColumn("ceiling", F.col("source_size") * F.lit(float(MOST_REPEATS)))
              .withColumn("per_weight", F.col("ceiling") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(upto), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.col("open_weight")))
    # The first source whose ceiling is not reached sets the level for itself and all after it.
    reached = F.min(F.when(F.col("level") <= F.col("per_weight"), F.struct("per_weight", "level"))).over(everything)
    level = F.coalesce(reached["level"], F.lit(float("inf")))
    return (shared.withColumn("target", F.least(F.col("ceiling"), F.col("weight") * level))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document enters a mix in which sources weigh as asked.

    Sources take the ``weights`` in turn, in code point order with null last, and share as many
    words as all documents hold. No source gets more than three times its own words; what it cannot
    take goes to the others by weight. Each document is taken ``repeats`` times: the whole number of
    times its source fits into the target, and once more when its hash lies under the source's
    threshold. Documents are told apart by id and text; equal rows share a hash and are taken alike.
    Null and empty texts have size 0 and are taken as others are, adding no words.

    Returns the id, ``size``, ``source``, ``source_size``, ``target``, ``repeats`` and ``taken``
    (``size`` times ``repeats``).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = written(docs.select(
        F.col(id_col), F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.xxhash64(text)), 64 - BUCKET_BITS * ROUNDS).alias("hash")), "sizes")
    targets = written(
        _source_targets(sizes, tuple(map(float, weights)))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")
    # Per source: the words still to be found, and the hash under which everything is taken so far.
    ends = targets.select("source", F.col("rest").alias("missing"), F.lit(0).cast("long").alias("under"))
    for round_ in range(1, ROUNDS + 1):
        shift = BUCKET_BITS * (ROUNDS - round_)
        bucket = F.shiftright("hash", shift)
        if round_ > 1:
            inside = sizes.join(ends.select(F.col("source").alias("s"), "under"), F.col("source").eqNullSafe(F.col("s"))
                                & (F.shiftright("hash", shift + BUCKET_BITS) == F.shiftright("under", shift + BUCKET_BITS)))
        else:
            inside = sizes
        histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("s").orderBy("bucket")
        filled = (histogram.withColumnRenamed("source", "s")
                  .withColumn("upto", F.sum("words").over(order)).withColumn("before", F.col("upto") - F.col("words"))
                  .join(ends, F.col("s").eqNullSafe(F.col("source"))))
        # The budget ends in the first bucket that would overfill it; the last round takes or leaves it whole.
        over = F.col("upto") > F.col("missing")
        if round_ == ROUNDS:
            nearer = F.col("upto") - F.col("missing") < F.col("missing") - F.col("before")
            end = F.struct("bucket", F.when(nearer, F.col("bucket") + 1).otherwise(F.col("bucket")).alias("under"), F.lit(0.0).alias("missing"))
        else:
            end = F.struct("bucket", F.shiftleft("bucket", shift).alias("under"), (F.col("missing") - F.col("before")).alias("missing"))
        past = F.struct((F.max("bucket") + 1).alias("bucket"), F.shiftleft(F.max("bucket") + 1, shift).alias("under"), F.lit(0.0).alias("missing"))
        ends = written(filled.groupBy("source").agg(F.coalesce(F.min(F.when(over, end)), past).alias("end"))
                       .select("source", "end.missing", "end.under"), "thresholds")
    chosen = targets.join(ends.select(F.col("source").alias("s"), "under"), F.col("source").eqNullSafe(F.col("s")), "left")
    return (sizes.join(chosen.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
            .withColumn("repeats", (F.col("whole") + (F.col("hash") < F.coalesce("under", F.lit(0))).cast("long")).cast("long"))
            .withColumn("repeats", F.least("repeats", F.lit(MOST_REPEATS).cast("long")))
            .select(id_col, "size", "source", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: rows repeated, left out or kept as they are."""
    times = mix.groupBy(id_col).agg(F.max("repeats").alias("__times"))
    return (docs.join(times, docs[id_col].eqNullSafe(times[id_col])).drop(times[id_col])
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__times").cast("int"))))
            .drop("__times", "__copy"))
