"""Language identification by the nearest centroid of character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.text import text_buffer

#: Places of the vectors that n-grams are hashed to, and the n-gram lengths in bytes.
DIMENSIONS = 4096
LENGTHS = (1, 2, 3)
#: Labelled documents that a model is fitted on, about, over all languages together.
TRAINING_DOCUMENTS = 2000
CENTROIDS = 4
UNDETERMINED = "und"

_ROWS = 64  # texts whose n-grams are counted together
_LONG = 1 << 20

# Letters keep their lower-case byte, bytes of non-ASCII characters stay, anything else is a space.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def ngram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed n-grams, a matrix of some rows at a time. Whole texts are read, long ones in parts."""
    raw, offsets = text_buffer(column)
    for first in range(0, len(column), _ROWS):
        last = min(first + _ROWS, len(column))
        counts = np.zeros(((last - first), DIMENSIONS), np.float32)
        at = int(offsets[first])
        while at < offsets[last]:
            end = min(int(offsets[last]), at + _LONG)
            data = _FOLD[raw[at:end]]
            kept = np.ones(len(data), bool)
            kept[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)  # runs of other characters count as one
            places = np.flatnonzero(kept)
            owner = np.searchsorted(offsets[first:last + 1], places + at, side="right") - 1
            data = data[places].astype(np.uint32)
            code = np.zeros(len(data), np.uint32)
            for n in range(1, max(LENGTHS) + 1):
                size = len(data) - n + 1
                if size <= 0:
                    break
                code = code[:size] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(n)
                if n in LENGTHS:
                    place = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
                    same = owner[:size] == owner[n - 1:]
                    flat = owner[:size][same] * DIMENSIONS + place[same]
                    counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
            at = end
        yield counts


@dataclass
class LanguageModel:
    """Centroids (rows of unit length) with the language of each and the least similarity it accepts."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    accepts: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from rows far apart, so the result depends on the rows alone."""
    centres = [_unit(rows.sum(axis=0, keepdims=True))[0]]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[int(np.argmin((rows @ np.array(centres).T).max(axis=1)))])
    found = np.array(centres)
    for _ in range(rounds):
        nearest = np.argmax(rows @ found.T, axis=1)
        found = _unit(np.array([rows[nearest == i].sum(axis=0) if (nearest == i).any() else found[i] for i in range(len(found))]))
    return found


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit centroids on a sample of about ``documents`` labelled texts, the same number per language.

    The sample is drawn by a hash of the id, so it is the same on every run. Rows with a null text or
    language, and texts without a letter, teach nothing.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in usable.groupBy(lang_col).count().orderBy(lang_col).collect()}  # one row per language
    if not sizes:
        return LanguageModel([], np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), np.zeros(0))
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col(lang_col) == lang, documents / len(sizes) / n).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("language sample"), id_col), F.lit(1 << 30)) < share * (1 << 30)

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.uint32).tobytes() for counts in ngram_counts(batch.column(1)) for row in counts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])

    sample = (usable.where(drawn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(vectors, "lang string, counts binary").orderBy("lang", "counts").collect())
    rows = np.empty((len(sample), DIMENSIONS), np.float32)
    for row, r in zip(rows, sample):
        row[:] = np.frombuffer(r["counts"], np.uint32)
    langs = np.array([r["lang"] for r in sample])
    idf = np.log((1 + len(sample)) / (1 + np.count_nonzero(rows, axis=0))) + 0.1
    del sample
    model = LanguageModel([], idf.astype(np.float32), np.zeros((0, DIMENSIONS)), np.zeros(0))
    for at in range(0, len(rows), 256):  # in place, as the driver has little memory to spare
        rows[at:at + 256] = model.vectors(rows[at:at + 256])
    centres, accepts = [], []
    for lang in sorted(set(langs.tolist())):
        own = rows[langs == lang]
        found = _clusters(own, CENTROIDS)
        centres.append(found)
        model.languages += [lang] * len(found)
        # Half the similarity of the oddest training text: what lies beyond resembles no language seen.
        accepts += [0.5 * float((own @ found.T).max(axis=1).min())] * len(found)
    model.centroids, model.accepts = np.concatenate(centres).astype(np.float32), np.array(accepts)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                      whole_rows: bool = False) -> DataFrame:
    """The nearest language of every whole text.

    Adds to the id, or with ``whole_rows`` to a struct ``row`` of all columns: ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected``:
    the text is null, has no letter, or lies farther from its centroid than any text learnt from by a
    wide margin. The first two kinds are ``und`` with score 0, as is every text when nothing was learnt.
    Rows are judged one by one, repeated ones alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: centroids times dimensions

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            near, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            at = 0
            for counts in ngram_counts(batch.column(1)) if known.languages else ():
                cosines = known.vectors(counts) @ known.centroids.T
                near[at:at + len(counts)] = cosines.argmax(axis=1)
                score[at:at + len(counts)] = np.clip(cosines.max(axis=1), 0, 1)
                at += len(counts)
            judged = lettered & bool(known.languages)
            names = [known.languages[i] if ok else UNDETERMINED for i, ok in zip(near, judged)]
            refused = ~judged if not known.languages else ~judged | (score < known.accepts[near])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(judged, score, 0.0)), pa.array(refused)],
                ["id", "lang_pred", "score", "rejected"])

    texts = docs.select((F.struct("*") if whole_rows else F.col(id_col)).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = (StructType().add(texts.schema["id"]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean"))
    return texts.mapInArrow(predict, schema).withColumnRenamed("id", "row" if whole_rows else id_col)
