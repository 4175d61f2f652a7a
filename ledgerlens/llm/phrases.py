"""Word sequences that occur together more often than their parts suggest, counted without loss.

Texts are kept in blocks of word numbers. Phrases grow by one word at a time, and only where both shorter
phrases inside them are frequent. A phrase is packed as the number of its beginning and of its last word; a
reversible mix of those bits is split into a quotient and a full remainder, so a filter holds counts of exactly
these phrases in a few bytes each. Filters of equal quotients meet in one task, which merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.llm.text import mix, text_buffer, word_hashes

#: Words of one block, about; a longer text is a block of its own.
BLOCK_WORDS = 1 << 20
#: Occurrences counted by one merging task, about.
PART_WORDS = 1 << 21
#: Blocks that are written to one file, and so held in memory together.
FILE_BLOCKS = 4
#: Tasks that look for the first phrases of one language.
_SHARES = 256
_U = np.uint64

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` was given."""
    x = x ^ (x >> _U(31)) ^ (x >> _U(62))
    x = x * _U(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> _U(27)) ^ (x >> _U(54))
    x = x * _U(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> _U(30)) ^ (x >> _U(60))


def _narrow(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _widened(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64) if count else np.empty(0, np.int64)


def pack_filter(values: np.ndarray, counts: np.ndarray, known_bits: int) -> dict[str, object]:
    """A counting quotient filter of sorted distinct values that agree in their first ``known_bits``.

    The next bits are the quotient: only the number of values per quotient is stored. The bits after them are
    the remainder, stored whole, so every value comes back from ``unpack_filter``.
    """
    quotient_bits = max(len(values) - 1, 1).bit_length()
    rest = 64 - known_bits - quotient_bits
    inside = values & _U((1 << (64 - known_bits)) - 1)
    runs = np.bincount((inside >> _U(rest)).astype(np.int64), minlength=1 << quotient_bits)
    remainders = (inside & _U((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]
    return {"size": len(values), "runs": _narrow(runs), "remainders": remainders.tobytes(), "counts": _narrow(counts)}


def unpack_filter(packed: dict[str, object], known: int, known_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and counts of a filter; ``known`` is what the first bits of all values are."""
    size = packed["size"]
    quotient_bits = max(size - 1, 1).bit_length()
    rest = 64 - known_bits - quotient_bits
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=_U), _widened(packed["runs"], 1 << quotient_bits))
    wide = np.zeros((size, 8), np.uint8)
    wide[:, :-(-rest // 8)] = np.frombuffer(packed["remainders"], np.uint8).reshape(size, -1)
    values = wide.view("<u8").reshape(-1) | quotients << _U(rest)
    return values | _U(known << (64 - known_bits)), _widened(packed["counts"], size)


def _strings(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Parts of a buffer as strings, A-Z as a-z."""
    offsets = np.append(0, np.cumsum(lengths))
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[raw[at]]))


def _block(langs: pa.Array, texts: pa.Array) -> dict[str, object]:
    """Texts as numbers of their distinct words, 0 between pieces, with the words and their languages."""
    names, lang_of = np.unique(np.array(langs.to_pylist(), object), return_inverse=True)
    hashes, ends = word_hashes(texts, _IN_WORD)
    raw, offsets = text_buffer(texts)
    raw, offsets = raw[offsets[0]:offsets[-1]], offsets - offsets[0]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    inside = np.append(_IN_WORD[raw], False)
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (edge | ~before))
    stops = np.flatnonzero(before & (edge | ~inside))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    lang = lang_of.reshape(-1)[owner]
    # A word counts per language, so the language is part of what identifies it.
    salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], _U)
    keys, first, number = np.unique(mix(hashes + salts[lang]), return_index=True, return_inverse=True)
    piece = np.cumsum(_BREAKS[raw])[starts] + owner if len(starts) else starts
    sequence = np.insert(number.reshape(-1) + 1, np.flatnonzero(np.diff(piece)) + 1, 0)
    return {"keys": keys.tobytes(), "words": sequence.astype(np.uint32).tobytes(),
            "names": _strings(raw, starts[first], (stops - starts)[first]), "name_lang": lang[first].astype(np.int32).tobytes(),
            "langs": [{"lang": n, "n": int(c)} for n, c in zip(names, np.bincount(lang, minlength=len(names)))], "size": len(hashes)}


_BLOCK = pa.schema([("keys", pa.binary()), ("words", pa.binary()), ("names", pa.list_(pa.string())), ("name_lang", pa.binary()),
                    ("langs", pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())]))), ("size", pa.int64())])
_BLOCK_SQL = "keys binary, words binary, names array<string>, name_lang binary, langs array<struct<lang string, n bigint>>, size bigint"


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        block = _block(table["lang"].chunk(0), table["text"].chunk(0))
        names = block["names"]
        block["names"] = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
        return pa.RecordBatch.from_arrays([block[f.name] if f.name == "names" else pa.array([block[f.name]], f.type) for f in _BLOCK], schema=_BLOCK)

    held, size = [], 0
    for batch in batches:
        # About six bytes make a word.
        ends = text_buffer(batch.column(1))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + BLOCK_WORDS * 6 - size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            held.append(batch.slice(first, last - first))
            size += int(ends[last] - ends[first])
            first = last
            if size >= BLOCK_WORDS * 6 or first < batch.num_rows:
                yield packed(held)
                held, size = [], 0
    if held:
        yield packed(held)


def _longer(words: np.ndarray, phrases: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase of ``length`` words may begin, and its packed and mixed beginning and last word."""
    at = np.flatnonzero((phrases[:-1] > 0) & (phrases[1:] > 0))
    return at, mix(phrases[at].astype(_U) << _U(32) | words[at + length - 1].astype(_U))


def _counts(row: dict[str, object], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases of a block in order, their counts, and for each place which of them begins there."""
    words = np.frombuffer(row["words"], np.uint32)
    if length == 1:
        at = np.flatnonzero(words)
        keys = np.frombuffer(row["keys"], _U)
        return keys, np.bincount(words[at], minlength=len(keys) + 1)[1:], at, words[at].astype(np.int64) - 1
    at, values = _longer(words, np.frombuffer(row["phrases"], np.uint32), length)
    keys, number, counts = np.unique(values, return_inverse=True, return_counts=True)
    return keys, counts, at, number.reshape(-1)


_FILTER = pa.struct([("size", pa.int64()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])
_FILTER_SQL = "part bigint, block bigint, filter struct<size bigint, runs binary, remainders binary, counts binary>"


def _filters(length: int, bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases of every block and cut the counts into one filter per merging task."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts, _, _ = _counts(row, length)
                cuts = np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=_U) << _U(64 - bits)), len(keys))
                parts = np.flatnonzero(np.diff(cuts))
                packed = [pack_filter(keys[cuts[p]:cuts[p + 1]], counts[cuts[p]:cuts[p + 1]], bits) for p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([row["block"]] * len(parts), pa.int64()),
                                                  pa.array(packed, _FILTER)], ["part", "block", "filter"])
    return count


_MERGED = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("ids", pa.binary()), ("owned", pa.binary()),
                     ("phrases", pa.list_(pa.struct([(c, pa.int64()) for c in ("id", "beginning", "last", "n")])))])
_MERGED_SQL = ("block bigint, part bigint, ids binary, owned binary, "
               "phrases array<struct<id bigint, beginning bigint, last bigint, n bigint>>")


def _merged(least: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    """Merge the filters of one part: number its frequent phrases and tell each block which of its own they are."""
    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        blocks, filters = table["block"].to_pylist(), [unpack_filter(f, part, bits) for f in table["filter"].to_pylist()]
        ends = np.cumsum([0, *(len(v) for v, _ in filters)])
        values, first, number = np.unique(np.concatenate([v for v, _ in filters]), return_index=True, return_inverse=True)
        totals = np.zeros(len(values), np.int64)
        np.add.at(totals, number.reshape(-1), np.concatenate([c for _, c in filters]))
        frequent = totals >= least
        ids = np.where(frequent, (np.cumsum(frequent) - 1 << bits) + part + 1, 0)
        if ids.max() >= 1 << 32:
            raise OverflowError("more frequent phrases than 32 bits can number")
        sent = ids[number.reshape(-1)].astype(np.uint32)
        owned = np.zeros(len(sent), bool)  # one block gives the wording of each word
        owned[first[frequent]] = True
        pairs = unmix(values[frequent])
        kept = zip(ids[frequent].tolist(), (pairs >> _U(32)).tolist(), (pairs & _U(0xFFFFFFFF)).tolist(), totals[frequent].tolist())
        rows = [{"block": b, "part": part, "ids": sent[x:y].tobytes(), "owned": owned[x:y].tobytes()}
                for b, x, y in zip(blocks, ends[:-1], ends[1:])]
        rows.append({"part": part, "phrases": [dict(zip(("id", "beginning", "last", "n"), k)) for k in kept]})
        return pa.Table.from_pylist(rows, _MERGED)
    return merge


_STATE = pa.schema([("block", pa.int64()), ("words", pa.binary()), ("phrases", pa.binary()), ("size", pa.int64()),
                    ("names", pa.list_(pa.struct([("id", pa.int64()), ("word", pa.string()), ("lang", pa.string())])))])
_STATE_SQL = "block bigint, words binary, phrases binary, size bigint, names array<struct<id bigint, word string, lang string>>"


def _advanced(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Write the numbers of frequent phrases into a block and leave out all that no longer phrase can use."""
    def advance(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(replies):
            return _STATE.empty_table()
        row = blocks.to_pylist()[0]
        replies = replies.sort_by("part")
        ids = np.frombuffer(b"".join(replies["ids"].to_pylist()), np.uint32)
        _, _, at, number = _counts(row, length)
        words, names = np.frombuffer(row["words"], np.uint32), []
        phrases = np.zeros(len(words) + 1, np.uint32)
        phrases[at] = ids[number]
        if length == 1:
            words = phrases[:-1]
            owned = np.flatnonzero(np.frombuffer(b"".join(replies["owned"].to_pylist()), bool))
            lang_of = np.frombuffer(row["name_lang"], np.int32)
            names = [{"id": int(ids[i]), "word": row["names"][i], "lang": row["langs"][lang_of[i]]["lang"]} for i in owned]
        # A longer phrase needs two neighbouring places; its words are kept, with a 0 after each run of them.
        pairs = np.flatnonzero((phrases[:-1] > 0) & (phrases[1:] > 0))
        cover = np.bincount(pairs, minlength=len(words) + 1)[:len(words) + 1] - np.bincount(pairs + length + 1, minlength=len(words) + 1)[:len(words) + 1]
        used = np.cumsum(cover) > 0
        kept = used | np.append(False, used[:-1])
        words, phrases = (np.where(used, a, 0)[kept].astype(np.uint32) for a in (np.append(words, 0), phrases))
        return pa.Table.from_pylist([{"block": row["block"], "words": words.tobytes(), "phrases": phrases.tobytes(), "size": len(pairs), "names": names}], _STATE)
    return advance


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All sequences of up to ``longest`` words that occur at least ``least`` times in texts of a language.

    Returns ``lang``, ``phrase`` (words joined by a space), ``size`` in words and ``n`` occurrences, overlaps
    included; and all words of each ``lang`` as ``n``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    state = written(texts.mapInArrow(_read_blocks, _BLOCK_SQL).withColumn("block", F.monotonically_increasing_id()), "phrase-blocks", FILE_BLOCKS)
    totals = state.select(F.inline("langs")).groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0")
    found, words, before = None, None, None
    for length in range(1, longest + 1):
        size = state.agg(F.sum("size")).first()[0] or 0
        bits = max(3, (size // PART_WORDS).bit_length())
        filters = state.drop("names").mapInArrow(_filters(length, bits), _FILTER_SQL)
        merged = written(filters.groupBy("part").applyInArrow(_merged(least, bits), _MERGED_SQL), "phrase-counts")
        counted = merged.where("block is null").select(F.inline("phrases"))
        if length < longest or length == 1:
            replies = merged.where("block is not null").select("block", "part", "ids", "owned")
            blocks = state if length == 1 else state.drop("names")
            state = written(blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_advanced(length), _STATE_SQL), "phrase-blocks", FILE_BLOCKS)
        if length == 1:
            words = written(state.select(F.inline("names")).join(counted.select("id", "n"), "id"), "phrase-words")
            before = words.select("id", "lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
            found = before
            continue
        begun = before.select(F.col("id").alias("beginning"), "lang", "phrase")
        last = words.select(F.col("id").alias("last"), "word")
        before = written(counted.join(begun, "beginning").join(last, "last").select(
            "id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.lit(length).alias("size"), "n"), "phrases")
        found = found.unionByName(before)
    return found.drop("id"), totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of every language whose words attract each other most.

    Texts, A-Z read as a-z, are split at ``. , ; : ! ?`` and line breaks; a phrase lies within one piece and its
    words are what spaces and tabs separate. A phrase of 2 to ``longest`` words that occurs ``a`` times, at least
    ``least``, is cut in two where its parts explain it best: they occur ``l`` and ``r`` times among the ``n``
    words of the language, and ``score`` is the least ``floor(1000 * a * n / (l * r))`` over all cuts, the first
    of equal ones. A phrase inside a longer one that occurs as often is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``; ties go by ``a``, then by the
    phrase's bytes. A null language reads as ``und``, a null text as empty; repeated rows count each time.
    """
    counted, totals = frequent_phrases(docs, longest, least, lang_col, text_col)
    cuts = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right"))
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    scored = scored.withColumn("score", F.expr("(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    # What a longer phrase contains also lies in its beginning or end one word shorter, which occur as often.
    inner = counted.where("size > 2").select("lang", F.col("n").alias("a"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")).distinct()
    order = [F.desc("score"), F.desc("a"), "phrase"]
    kept = best.join(inner, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    # A language can hold most phrases, so its first ones are found in shares before they meet in one task.
    share = Window.partitionBy("lang", F.xxhash64("phrase") % _SHARES).orderBy(*order)
    leading = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    order = Window.partitionBy("lang").orderBy(*order)
    return (leading
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
