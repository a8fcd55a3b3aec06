"""Toxicity scores from a small recurrent network.

Every word is described by two kinds of input learned from labelled texts: how
much more often the whole word occurs in toxic documents, and the same for its
runs of four bytes, so that unseen forms of a word count too. A bidirectional
gated recurrent network reads overlapping windows of words, attention pools
each window, and a document scores as high as its worst window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The model is fitted on at most this many labelled documents, chosen by hash.
TRAINING_DOCUMENTS = 6_000
WINDOW_WORDS, STRIDE_WORDS = 32, 24
INPUTS, HIDDEN, ATTENTION = 3, 8, 8
TABLE_BITS = 22
# Log odds are kept in steps of 1 / SCALE.
SCALE = 16
PRIOR_DOCUMENTS = 10
ROUNDS, STEPS, BATCH, RATE = 4, 60, 256, 0.01
# Windows scored at once; bounds memory for texts of any length.
CHUNK = 2_048
# Table slots worked on at once, to keep temporary arrays small.
SLOTS = 1 << 18

_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_ODD = np.uint32(2654435761)


def _hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of a text's words, of the byte runs in them, and where each word's runs start."""
    data = np.frombuffer(b" " + text.lower() + b"    ", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        none = np.zeros(0, np.int64)
        return none, none, none
    # The run that starts one byte before a word holds its beginning.
    starts = edges[::2]
    letters = data * inside
    runs = np.lib.stride_tricks.as_strided(letters, (len(letters) - 3, 4), (1, 1)).copy().view("<u4")[:edges[-1] + 1, 0]
    # A run ends with its word.
    for gap, below in ((0xFF00, 0xFF), (0xFF0000, 0xFFFF)):
        runs = np.where(runs & np.uint32(gap), runs, runs & np.uint32(below))
    runs *= _ODD
    # A word's hash adds up its runs', mixed once more.
    words = np.add.reduceat((runs ^ runs >> np.uint32(15)) * _ODD, starts, dtype=np.uint32) * _ODD
    return words >> np.uint32(32 - TABLE_BITS), runs >> np.uint32(32 - TABLE_BITS), starts


def _inputs(hashed: tuple[np.ndarray, np.ndarray, np.ndarray], words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Network inputs of each word: the log odds of the word, and the largest and mean of its runs'."""
    slots, grams, starts = hashed
    if not len(slots):
        return np.zeros((0, INPUTS), np.float32)
    odds = runs[grams]
    mean = np.add.reduceat(odds, starts, dtype=np.int32) / np.diff(starts, append=len(odds)).astype(np.float32)
    return np.stack([words[slots], np.maximum.reduceat(odds, starts), mean], 1).astype(np.float32) / np.float32(SCALE)


def _windows(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows (n, words, inputs) that cover all words, and how many words each has."""
    n = max(1, -(-(len(inputs) - (WINDOW_WORDS - STRIDE_WORDS)) // STRIDE_WORDS))
    padded = np.zeros(((n - 1) * STRIDE_WORDS + WINDOW_WORDS, INPUTS), np.float32)
    padded[:len(inputs)] = inputs
    starts = np.arange(n) * STRIDE_WORDS
    return padded[starts[:, None] + np.arange(WINDOW_WORDS)], np.minimum(len(inputs) - starts, WINDOW_WORDS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial_weights(seed: int = 1) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {f"{name}{d}": shape for d in "fb" for name, shape in (
        ("input", (3 * HIDDEN, INPUTS)), ("state", (3 * HIDDEN, HIDDEN)), ("bias", (3 * HIDDEN, 1)))}
    shapes |= {"look": (ATTENTION, 2 * HIDDEN), "heed": (ATTENTION,), "out": (2 * HIDDEN,), "base": (1,)}
    return {k: (np.zeros(s) if k.startswith("b") else random.normal(0, 0.3, s)).astype(np.float32)
            for k, s in shapes.items()}


def forward(w: dict[str, np.ndarray], x: np.ndarray, length: np.ndarray, keep: bool = False):
    """Logit of each window (n, words, inputs); with ``keep`` also what ``backward`` needs.

    Windows lie along the last axis of all arrays inside, so each gate is one solid block.
    """
    x = np.ascontiguousarray(x.transpose(1, 2, 0))
    steps, _, n = x.shape
    there = (np.arange(steps)[:, None] < length).astype(x.dtype)
    states = np.empty((steps, 2 * HIDDEN, n), x.dtype)
    trace = []
    for d, order, side in (("f", range(steps), slice(0, HIDDEN)), ("b", range(steps)[::-1], slice(HIDDEN, None))):
        h = np.zeros((HIDDEN, n), x.dtype)
        for t in order:
            from_input = w["input" + d] @ x[t] + w["bias" + d]
            from_state = w["state" + d] @ h
            gates = _sigmoid(from_input[:2 * HIDDEN] + from_state[:2 * HIDDEN])
            reset, take = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(from_input[2 * HIDDEN:] + reset * from_state[2 * HIDDEN:])
            before, h = h, h + there[t] * take * (new - h)
            states[t, side] = h
            if keep:
                trace.append((d, t, side, before, reset, take, new, from_state[2 * HIDDEN:]))
    seen = np.tanh(w["look"] @ states)
    # A window without words heeds its first place alone.
    heed = np.where((there > 0) | (np.arange(steps) == 0)[:, None], w["heed"] @ seen, np.float32(-1e9))
    heed = np.exp(heed - heed.max(0))
    heed /= heed.sum(0)
    pooled = np.einsum("tn,thn->hn", heed, states)
    logits = w["out"] @ pooled + w["base"][0]
    return (logits, (x, there, states, trace, seen, heed, pooled)) if keep else logits


def backward(w: dict[str, np.ndarray], kept: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weights, given the loss's slope at each logit."""
    x, there, states, trace, seen, heed, pooled = kept
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["out"], g["base"] = pooled @ slope, np.array([slope.sum()], x.dtype)
    at_pool = w["out"][:, None] * slope
    at_heed = (states * at_pool).sum(1)
    at_heed = heed * (at_heed - (heed * at_heed).sum(0))
    g["heed"] = np.einsum("tn,tan->a", at_heed, seen)
    at_seen = at_heed[:, None] * w["heed"][:, None] * (1 - seen ** 2)
    g["look"] = np.einsum("tan,thn->ah", at_seen, states)
    at_states = heed[:, None] * at_pool + w["look"].T @ at_seen
    carried = {"f": 0.0, "b": 0.0}
    for d, t, side, before, reset, take, new, from_state in reversed(trace):
        at_h = at_states[t, side] + carried[d]
        moved = at_h * there[t]
        at_new = moved * take * (1 - new ** 2)
        at_take = moved * (new - before) * take * (1 - take)
        at_reset = at_new * from_state * reset * (1 - reset)
        at_input = np.concatenate([at_reset, at_take, at_new])
        at_state = np.concatenate([at_reset, at_take, at_new * reset])
        g["input" + d] += at_input @ x[t].T
        g["bias" + d] += at_input.sum(1, keepdims=True)
        g["state" + d] += at_state @ before.T
        carried[d] = at_h - moved * take + w["state" + d].T @ at_state
    return g


@dataclass
class ToxicityModel:
    """Log odds of words and byte runs by table slot, and the network's weights."""

    words: np.ndarray
    runs: np.ndarray
    weights: dict[str, np.ndarray]

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """The probability that each text is toxic, from all windows of the whole text."""
        worst: list[float] = []
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def read() -> None:
            x, length = (np.concatenate(part) for part in zip(*waiting, strict=True))
            found = np.concatenate([forward(self.weights, x[i:i + CHUNK], length[i:i + CHUNK])
                                    for i in range(0, len(x), CHUNK)])
            worst.extend(np.maximum.reduceat(found, np.cumsum([0] + [len(w) for w, _ in waiting])[:-1]))
            waiting.clear()

        held = 0
        for text in texts:
            waiting.append(_windows(_inputs(_hashes(text), self.words, self.runs)))
            held += len(waiting[-1][0])
            if held >= CHUNK:
                read()
                held = 0
        if waiting:
            read()
        return _sigmoid(np.array(worst))


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float, less_toxic: int = 0, less_clean: int = 0) -> np.ndarray:
    """Log odds of each table slot from its counts, each first lowered as given, but not below 0."""
    odds = np.empty(len(toxic), np.int8)
    for at in range(0, len(toxic), SLOTS):
        t = np.maximum(toxic[at:at + SLOTS] - less_toxic, 0) + PRIOR_DOCUMENTS * share
        c = np.maximum(clean[at:at + SLOTS] - less_clean, 0) + PRIOR_DOCUMENTS * (1 - share)
        odds[at:at + SLOTS] = np.clip(np.round((np.log(t / c) - float(np.log(share / (1 - share)))) * SCALE), -127, 127)
    return odds


def fit(texts: list[bytes], toxic: np.ndarray, seed: int = 1) -> ToxicityModel:
    """A model from labelled texts; with one class only it gives every text that class's score."""
    toxic = np.asarray(toxic, bool)
    share = float(toxic.mean()) if len(toxic) else 0.0
    weights = initial_weights(seed)
    if share in (0.0, 1.0):
        flat = np.zeros(1 << TABLE_BITS, np.int8)
        weights["out"][:] = 0
        weights["base"][:] = 10 if share else -10
        return ToxicityModel(flat, flat, weights)
    # Texts are hashed anew each time, since their hashes take several times the room of the texts.
    tables = []
    for kind in (0, 1):
        clean, bad = counts = np.zeros((2, 1 << TABLE_BITS), np.float32)
        for text, y in zip(texts, toxic, strict=True):
            counts[int(y)][np.unique(_hashes(text)[kind])] += 1
        # For training, a document's own label is taken out of the counts of what it holds.
        tables.append([_log_odds(bad, clean, share, *own) for own in ((0, 0), (0, 1), (1, 0))])
        del clean, bad, counts
    (words, *own_words), (runs, *own_runs) = tables
    parts = [_windows(_inputs(_hashes(text), own_words[int(y)], own_runs[int(y)]))
             for text, y in zip(texts, toxic, strict=True)]
    sizes = [len(p[0]) for p in parts]
    first = np.cumsum([0] + sizes)[:-1]
    length = np.concatenate([p[1] for p in parts])
    x = np.concatenate([p[0] for p in parts])
    del parts, tables

    random = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    worst = x.sum(2).max(1)
    step = 0
    for _ in range(ROUNDS):
        # Each document is represented by its worst window so far.
        order = np.lexsort((worst, np.repeat(np.arange(len(sizes)), sizes)))
        chosen = order[np.r_[first[1:], len(x)] - 1]
        bad, good = chosen[toxic], chosen[~toxic]
        for _ in range(STEPS):
            at = np.r_[random.choice(bad, BATCH // 2), random.choice(good, BATCH // 2)]
            logits, kept = forward(weights, x[at], length[at], keep=True)
            slope = (_sigmoid(logits) - (np.arange(BATCH) < BATCH // 2)) / BATCH
            step += 1
            for k, g in backward(weights, kept, slope.astype(np.float32)).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                weights[k] -= RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
        worst = np.concatenate([forward(weights, x[i:i + CHUNK], length[i:i + CHUNK]) for i in range(0, len(x), CHUNK)])
    # Training saw as many toxic windows as clean ones.
    weights["base"] += np.float32(np.log(share / (1 - share)))
    return ToxicityModel(words, runs, weights)


def fit_documents(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                  label: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from the labelled documents, at most ``most`` of them, chosen by a hash of the id.

    Labels that are null or have no document are passed over.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), (F.col(label) == 1).alias("toxic"))
              .orderBy(F.xxhash64("id"), "toxic").limit(most))
    rows = (documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(chosen), "id").orderBy("id", "text", "toxic").toArrow())
    return fit(rows["text"].to_pylist(), np.array(rows["toxic"].to_pylist(), bool))


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return lambda text: score(F.coalesce(text, F.lit("")).cast("binary"))
