"""Encoding text to SentencePiece ids and back with a weighted transducer.

The model file gives a normaliser, pieces and byte fallback. Composed with a
text they span a lattice: an arc for each piece that the text holds at a place,
and one for each character that no piece covers, spelled in bytes. Its
tropical-semiring shortest path is the encoding. In unigram models an arc
weighs the piece's negative score. In merge (BPE) models an arc weighs nothing
if merging leaves it and the arc before it apart, and infinitely much if not;
just one path is then finite, the one that merging would give.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Encoded words and pairs of pieces that a Python worker keeps. A cluster node runs many workers beside one
# another, and most words of a corpus that are not among the frequent ones never come back.
MEMORY_WORDS, MEMORY_PAIRS = 80_000, 150_000
# Texts whose ids are handed on together.
SLICE_TEXTS = 500
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


def default_model() -> bytes:
    """The model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Memory:
    """What was worked out before, ``size`` to twice as many values; those asked for again stay.

    A key is kept from the second time on, since most keys never come back.
    """

    def __init__(self, work_out: Callable, size: int):
        self.work_out, self.size, self.recent, self.earlier = work_out, size, {}, {}
        self.met = bytearray(1 << 20)

    def __getitem__(self, key):
        value = self.recent.get(key)
        if value is not None:
            return value
        value = self.earlier.get(key)
        if value is None:
            value, slot = self.work_out(key), hash(key) % len(self.met)
            if not self.met[slot]:
                self.met[slot] = 1
                return value
        if len(self.recent) >= self.size:
            self.earlier, self.recent, self.met = self.recent, {}, bytearray(len(self.met))
        self.recent[key] = value
        return value


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model file, compiled once in each Python worker."""
    return Transducer(model)


class Transducer:
    """A compiled model: ``encode`` gives int32 ids, ``decode`` the text."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.merges = proto.trainer_spec.model_type == BPE
        if not self.merges and proto.trainer_spec.model_type != UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep text as it is, but for spaces, are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte fallback")
        # Words can be taken one by one if no piece has a space after another character.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.spelled = [b""] * len(proto.pieces)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.halves: dict[str, tuple[str, str]] = {}
        if self.merges:
            for piece in list(self.ids):
                if len(piece) > 1 and (parts := self.merged(piece, to=2)) and len(parts) == 2:
                    self.halves[piece] = (parts[0], parts[1])
                elif len(piece) > 1:  # merging never gives this piece
                    del self.ids[piece]
        # The id of each piece, -1 for what only begins one.
        self.arcs = {p[:i]: -1 for p in self.ids for i in range(1, len(p))} | self.ids
        self.pieces = [p.piece for p in proto.pieces]
        # The last one stands for the start of a text and for characters without a piece; neither merges with anything.
        self.start = len(self.pieces)
        self.lengths = [*map(len, self.pieces), 1]
        # The longest piece that begins each piece, or spelling its first character if that is none; -1 if nothing does.
        self.shorter = [-1] * (self.start + 1)
        for piece, i in self.ids.items():
            begins = (self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids)
            self.shorter[i] = next(begins, -1 if len(piece) == 1 else self.start)
        self.model = model
        self.apart: dict[int, bool] = {}
        self.words = Memory(self.shortest_path, MEMORY_WORDS)

    def __reduce__(self):
        return compiled, (self.model,)

    def merged(self, text: str, to: int = 1) -> list[str]:
        """``text`` after merging its characters, the pair with the best score first, down to ``to`` parts."""
        parts = list(text)
        while len(parts) > to:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging gives these two pieces side by side.

        Their merges are undone at the border, the latest first. If the parts that
        then meet could have merged with each other before that, they would have.
        Equal scores merge from the left.
        """
        done = (np.inf, 0)
        while True:
            across = self.scores.get(left + right)
            if across is not None and (-across, 1) < done:
                return False
            a = (-self.scores[left], 0) if left in self.halves else None
            b = (-self.scores[right], 2) if right in self.halves else None
            if a is None and b is None:
                return True
            if b is None or a is not None and a > b:
                done, left = a, self.halves[left][1]
            else:
                done, right = b, self.halves[right][0]

    def shortest_path(self, text: str) -> bytes:
        """Ids along the best path through the lattice of normalised ``text``."""
        path = self._only_path(text) if self.merges else self._lightest_path(text)
        if self.start not in path:
            return array("i", path).tobytes()
        out, at = array("i"), 0
        for i in path:
            if i == self.start:
                out.extend([self.bytes[b] for b in text[at].encode()])
            else:
                out.append(i)
            at += self.lengths[i]
        return out.tobytes()

    def _only_path(self, text: str) -> list[int]:
        """The arcs of the path whose weights are all zero; all other paths weigh infinitely much.

        Just one path without an infinite weight leads to any place. So a walk that takes
        the longest piece first and backs up where it gets stuck enters no place twice.
        """
        if len(self.apart) > MEMORY_PAIRS:
            self.apart.clear()
        get, apart, lengths, first, n = self.arcs.get, self.apart, self.lengths, self.start, len(text)
        path, stuck, start, before = [], set(), 0, first
        while start < n:
            arc = first  # a character to be spelled in bytes, if no piece is found
            for end in range(start + 1, n + 1):
                i = get(text[start:end])
                if i is None:  # no piece begins like this
                    break
                if i >= 0:
                    arc = i
            while True:
                if arc < 0:
                    stuck.add(start)
                    arc = path.pop()
                    start -= lengths[arc]
                    before = path[-1] if path else first
                elif start + lengths[arc] not in stuck:
                    pair = before * (first + 1) + arc
                    known = apart.get(pair)
                    if known is None:
                        known = apart[pair] = (before == first or arc == first
                                               or self.stay_apart(self.pieces[before], self.pieces[arc]))
                    if known:
                        break
                arc = self.shorter[arc]
            path.append(arc)
            start += lengths[arc]
            before = arc
        return path

    def _lightest_path(self, text: str) -> list[int]:
        """The arcs of the path with the smallest sum of weights, the pieces' negative scores."""
        fallback = 10.0 - min(self.scores.values())
        costs, last = [0.0] + [np.inf] * len(text), [self.start] * (len(text) + 1)
        for start in range(len(text)):
            cost = costs[start]
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                i = self.arcs.get(piece)
                if i is None:
                    break
                if i >= 0 and cost - self.scores[piece] < costs[end]:
                    costs[end], last[end] = cost - self.scores[piece], i
            if text[start] not in self.ids and cost + fallback < costs[start + 1]:
                costs[start + 1], last[start + 1] = cost + fallback, self.start
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= self.lengths[last[end]]
        return path[::-1]

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        normal = self.prefix + text.replace(" ", SPACE)
        if not self.by_word:
            return self.shortest_path(normal)
        recent, words = self.words.recent.get, self.words
        return b"".join([recent(word) or words[word] for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", normal)])

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The rows of Spark's batches in smaller ones, so that fewer results wait in memory."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_TEXTS):
            yield batch.iloc[at:at + SLICE_TEXTS]


def encoder(model: bytes | None = None) -> Callable[[Column], Column]:
    """A function from a text column to its ids as array<int>; null and empty texts have none."""
    transducer = compiled(model or default_model())

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _slices(batches):
            yield pd.Series([np.frombuffer(transducer.encode(t or ""), np.int32) for t in texts], dtype=object)

    return encode


def checked_encoder(model: bytes | None = None) -> Callable[[Column], Column]:
    """Like ``encoder``, but gives ``ids`` and ``restored``: whether decoding them gives the text back.

    Both happen in one pass, so that a task holds one memory of words and no ids cross over twice.
    """
    transducer = compiled(model or default_model())

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _slices(batches):
            ids = [np.frombuffer(transducer.encode(t or ""), np.int32) for t in texts]
            same = [transducer.decode(i.tolist()) == (t or "").replace(SPACE, " ") for i, t in zip(ids, texts, strict=True)]
            yield pd.DataFrame({"ids": ids, "restored": same})

    return encode


def decoder(model: bytes | None = None) -> Callable[[Column], Column]:
    """A function from a column of ids to the text; a space mark in the original text comes back as a space."""
    transducer = compiled(model or default_model())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in _slices(batches):
            yield pd.Series(["" if i is None else transducer.decode(i.tolist()) for i in ids], dtype=object)

    return decode
