"""Token ids of whole texts through a per-worker memory of text pieces.

A tokenizer's splitting rule never lets a token span a single space between two words, so a text
can be cut there, each distinct piece encoded once by the tokenizers library, and the pieces' ids
joined. Repeated words then cost one dictionary lookup instead of a run of the merge rules.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Spark runs a worker per core; threads inside a worker would only compete with them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Pieces a worker remembers before it starts afresh, and the longest piece worth remembering.
REMEMBERED = 750_000
LONGEST = 48

#: Letters with ASCII punctuation after them. Splitting rules part the two, except at an apostrophe.
_TAILED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")
_SPLIT = re.compile(r" (?=\S)")
_UNEVEN = re.compile(r"^ | $| \s")
_ENCODERS: dict[tuple[int, bool], "PieceEncoder"] = {}


class PieceEncoder:
    """Encodes texts with the tokenizer described by the JSON text ``spec``.

    ``spaces_kept`` says whether the tokenizer joins a space to the word after it (byte-level
    tokenizers) or drops white space. Texts that contain a special token's string go to the
    library whole, as those strings are matched before the text is split.
    """

    def __init__(self, spec: str, spaces_kept: bool):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaces_kept = spaces_kept
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.known_lengths: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str]:
        if not self.spaces_kept:
            return text.replace("\n", " ").split(" ")
        parts = _SPLIT.split(text) if _UNEVEN.search(text) else text.split(" ")
        if text[:1] == " " and parts[0] == "":
            return [" " + p for p in parts[1:]]
        return [parts[0], *[" " + p for p in parts[1:]]]

    def _values(self, texts: list[str | None], known: dict, convert: Callable, start: dict) -> Iterator[list]:
        """Per text, ``convert`` of the ids of its pieces. Pieces not in ``known`` are encoded together and kept there."""
        for first in range(0, len(texts), 256):
            if len(known) > REMEMBERED:
                known.clear()
                known.update(start)
            rows, new = [], {}
            for text in texts[first:first + 256]:
                if not text:
                    rows.append(([], []))
                    continue
                parts = [text] if self.special.search(text) else self._pieces(text)
                found = list(map(known.get, parts))
                if None in found:
                    new.update((p, None) for p, v in zip(parts, found) if v is None)
                    rows.append((parts, found))
                else:
                    rows.append(([], found))
            new = dict(zip(new, map(convert, self.tokenizer.encode_batch_fast(list(new), add_special_tokens=False))))
            known.update((p, v) for p, v in new.items() if len(p) <= LONGEST)
            for parts, found in rows:
                yield [new[p] if v is None else v for p, v in zip(parts, found)] if parts else found

    def lengths(self, texts: list[str | None], frequent: dict[str, int]) -> list[int]:
        """Number of ids of every text. ``frequent`` holds pieces whose numbers are known from the start."""
        if not self.known_lengths:
            self.known_lengths.update(frequent)
        return [sum(v) for v in self._values(texts, self.known_lengths, len, frequent)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end as unsigned 32-bit integers, and the offsets between texts; null reads as empty.

        Only for tokenizers that drop white space. Pieces are numbered per call, so each distinct one is looked up once.
        """
        texts = pc.fill_null(texts, "")
        special = pc.match_substring_regex(texts, self.special.pattern) if self.special.pattern != "(?!)" else pa.array([False] * len(texts))
        split = pc.split_pattern(pc.replace_substring(pc.if_else(special, "", texts), "\n", " "), " ")
        pieces = split.flatten().dictionary_encode()
        known = self._known_ids(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, starts = np.frombuffer(b"".join(known), np.uint32), np.cumsum(sizes) - sizes
        number = pieces.indices.to_numpy()
        counts = sizes[number]
        ends = np.append(0, np.cumsum(counts))
        out = ids[np.arange(ends[-1]) + np.repeat(starts[number] - ends[:-1], counts)]
        offsets = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        if pc.any(special).as_py():  # these are matched before a text is split, so their texts go to the library whole
            parts = np.split(out, offsets[1:-1])
            for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
                parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            out, offsets = np.concatenate(parts), np.append(0, np.cumsum(list(map(len, parts))))
        return out, offsets

    def _known_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as bytes; new pieces are encoded together and remembered."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, found = self.known, list(map(self.known.get, pieces))
        cut = {i: _TAILED.fullmatch(pieces[i]) for i, v in enumerate(found) if v is None}
        parts = {i: m.groups() if m else (pieces[i],) for i, m in cut.items()}
        new = {p for both in parts.values() for p in both if p not in known}
        fresh = dict(zip(new, (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(list(new), add_special_tokens=False))))
        known.update((p, v) for p, v in fresh.items() if len(p) <= LONGEST)
        for i, both in parts.items():
            found[i] = b"".join([fresh[p] if p in fresh else known[p] for p in both])
        return found


def piece_encoder(spec: str, spaces_kept: bool) -> PieceEncoder:
    """The worker's encoder for this tokenizer; kept between tasks of a reused worker."""
    key = (hash(spec), spaces_kept)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(spec, spaces_kept)
    return _ENCODERS[key]
