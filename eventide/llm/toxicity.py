"""Toxicity scores from a bidirectional recurrent network over words and characters.

Every word enters the network as evidence learned from labelled texts: that of
the word itself and that of its leading and trailing characters, so unseen
inflections of a known stem still count.  A gated recurrent network reads
overlapping windows of words in both directions, attention pools each window,
and a text scores as its most toxic window.  Fitting is plain numpy.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import stored
from eventide.llm.wordscan import ALNUM, find_words, mix, slices

SAMPLE_DOCS = 1_500
WINDOW = 24
STRIDE = 12
HIDDEN = 8
# Character inputs: bytes taken from the start (positive) or end (negative) of a word.
PIECES = (4, 5, 6, -4)
THRESHOLD = 0.3

_FILTER_BITS = 21


def _features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its pieces (one column per input), and words per text as offsets."""
    words = find_words(data, at, ALNUM)
    columns = [mix(words.hashes(), 60)]
    for k, size in enumerate(PIECES):
        if size > 0:
            part = words.hashes(words.start, np.minimum(words.end, words.start + size))
        else:
            part = words.hashes(np.maximum(words.start, words.end + size), words.end)
        columns.append(mix(part, 61 + k))
    return np.stack(columns, axis=1), words.first


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of every window; the last one ends with its text."""
    sizes = np.diff(first)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(sizes)), count)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(turn * STRIDE, np.maximum(sizes[row] - WINDOW, 0))
    return first[row] + start, np.minimum(sizes[row], WINDOW), row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Network:
    """Two gated recurrent layers of opposite direction, attention pooling and one output."""

    def __init__(self, inputs: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{k}{d}": v for d in "fb" for k, v in (("W", draw(inputs, 3 * HIDDEN)), ("U", draw(HIDDEN, 3 * HIDDEN)), ("b", np.zeros(3 * HIDDEN, np.float32)))}
        self.weights |= {"a": draw(2 * HIDDEN), "o": draw(2 * HIDDEN), "c": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, mask: np.ndarray, d: str, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (steps, windows, HIDDEN) of one direction; steps that are masked pass the state on."""
        w, n = self.weights, HIDDEN
        h = np.zeros((x.shape[1], n), np.float32)
        states, tape = np.empty((len(x), x.shape[1], n), np.float32), []
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            gates = x[t] @ w["W" + d] + w["b" + d]
            inner = h @ w["U" + d]
            zr = _sigmoid(gates[:, : 2 * n] + inner[:, : 2 * n])
            z, r = zr[:, :n], zr[:, n:]
            new = np.tanh(gates[:, 2 * n :] + r * inner[:, 2 * n :])
            out = h + mask[t][:, None] * (1 - z) * (new - h)
            if keep:
                tape.append((t, h, z, r, new, inner[:, 2 * n :]))
            states[t] = h = out
        return states, tape

    def logits(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """A logit per window for inputs (steps, windows, inputs); with ``keep`` also what ``step`` needs."""
        runs = [self._run(x, mask, d, keep) for d in "fb"]
        states = np.concatenate([r[0] for r in runs], axis=2)
        score = np.where(mask > 0, states @ self.weights["a"], -1e9)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        logit = pooled @ self.weights["o"] + self.weights["c"][0]
        return (logit, runs, states, share, pooled) if keep else logit

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss by backpropagation through time."""
        w, n = self.weights, HIDDEN
        logit, runs, states, share, pooled = self.logits(x, mask, keep=True)
        error = ((_sigmoid(logit) - label) * weight / weight.sum()).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["o"], grad["c"][0] = pooled.T @ error, error.sum()
        by_pool = error[:, None] * w["o"]
        by_share = (states * by_pool).sum(axis=2)
        by_score = share * (by_share - (share * by_share).sum(axis=0))
        grad["a"] = np.einsum("tb,tbh->h", by_score, states)
        by_state = share[:, :, None] * by_pool + by_score[:, :, None] * w["a"]
        for k, d in enumerate("fb"):
            carry = np.zeros((x.shape[1], n), np.float32)
            for t, h, z, r, new, inner in reversed(runs[k][1]):
                total = carry + by_state[t][:, k * n : (k + 1) * n]
                m = mask[t][:, None]
                by_new = total * m * (1 - z) * (1 - new**2)
                by_z = total * m * (h - new) * z * (1 - z)
                by_r = by_new * inner * r * (1 - r)
                outer = np.hstack([by_z, by_r, by_new])
                deep = np.hstack([by_z, by_r, by_new * r])
                grad["W" + d] += x[t].T @ outer
                grad["b" + d] += outer.sum(axis=0)
                grad["U" + d] += h.T @ deep
                carry = total * (1 - m * (1 - z)) + deep @ w["U" + d].T
        return grad


@dataclass
class ToxicityModel:
    """Evidence per hashed feature, the network, and the curve from window logit to probability."""

    keys: np.ndarray
    evidence: np.ndarray
    network: Network
    scale: float
    shift: float

    def __post_init__(self):
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Evidence of every feature; features not learned have none."""
        flat = features.ravel()
        out = np.zeros(len(flat), np.float32)
        hit = np.flatnonzero(self.seen[flat & np.uint64((1 << _FILTER_BITS) - 1)])
        if len(hit):
            spot = np.minimum(np.searchsorted(self.keys, flat[hit]), len(self.keys) - 1)
            out[hit] = np.where(self.keys[spot] == flat[hit], self.evidence[spot], 0)
        return out.reshape(features.shape)

    def window_logits(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A logit for every window and the text it belongs to."""
        start, size, row = _windows(first)
        return _all_logits(self.network, self.inputs(features), start, size), row

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One probability per text: that of its most toxic window, 0 for a text without words."""
        logits, row = self.window_logits(features, first)
        best = np.full(len(first) - 1, -np.inf)
        np.maximum.at(best, row, logits)
        return _sigmoid(best * self.scale + self.shift) if self.scale else np.full(len(best), _sigmoid(np.float64(self.shift)))


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Network inputs (steps, windows, inputs) and mask of the given windows."""
    step = np.arange(WINDOW)[:, None]
    mask = (step < size).astype(np.float32)
    return values[np.minimum(start + step, len(values) - 1)] * mask[:, :, None], mask


def _all_logits(network: Network, values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A logit for each window, some thousand windows at a time."""
    logits = [network.logits(*gather(values, start[i : i + 8192], size[i : i + 8192])) for i in range(0, len(start), 8192)]
    return np.concatenate(logits or [np.zeros(0, np.float32)])


def _evidence(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed log ratio of a feature's toxic share to the overall share, for features of three texts or more."""
    base = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    found = []
    # One input at a time: the hashes of different inputs differ, and this bounds the memory.
    for k in range(1 + len(PIECES)):
        distinct = [np.unique(f[:, k]) for f in features]
        keys, spot, n = np.unique(np.concatenate(distinct), return_inverse=True, return_counts=True)
        hits = np.bincount(spot, weights=np.repeat(toxic, [len(d) for d in distinct]), minlength=len(keys))
        value = np.log((hits + 3 * base) / (n + 3) / base)
        use = (n >= 3) & (np.abs(value) > 0.2)
        found.append((keys[use], value[use].astype(np.float32)))
    keys, values = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    return keys[order], values[order]


def fit_texts(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, seed: int = 7, turns: int = 4, batches: int = 40) -> ToxicityModel:
    """Fit a model on labelled texts; without both labels it scores every text alike.

    Evidence is learned on one half and the network on the other, so the
    network meets words as it will meet those of unseen texts.  Afterwards the
    evidence is learned again on everything.
    """
    features: list[np.ndarray] = []
    for _, _, data, at in slices(texts):
        found, first = _features(data, at)
        features += np.split(found, first[1:-1])
    network = Network(1 + len(PIECES), seed)
    if not len(toxic) or toxic.min() == toxic.max():
        share = float(toxic.mean()) if len(toxic) else 0.5
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.float32), network, 0.0, 4.0 * (2 * share - 1))
    rng = np.random.default_rng(seed)
    half = np.zeros(len(toxic), bool)
    for label in (0, 1):
        rows = rng.permutation(np.flatnonzero(toxic == label))
        half[rows[: len(rows) // 2]] = True
    sets = []
    for part in (half, ~half):
        learned = ToxicityModel(*_evidence([f for f, p in zip(features, part) if p], toxic[part]), network, 1.0, 0.0)
        rows = np.flatnonzero(~part)
        own = [features[i] for i in rows]
        first = np.concatenate([[0], np.cumsum([len(f) for f in own])]).astype(np.int64)
        start, size, row = _windows(first)
        values = np.concatenate([learned.inputs(f) for f in own]) if own else np.zeros((0, 1 + len(PIECES)), np.float32)
        sets.append((values, start, size, rows[row]))
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    steps = 0
    for turn in range(turns):
        for values, start, size, row in sets:
            if not len(start):
                continue
            # A toxic text's label belongs to its worst window; of clean texts, any window may teach.
            sums = np.concatenate([[0], np.cumsum(np.maximum(values, 0).sum(axis=1))])
            rank = sums[start + size] - sums[start] if turn == 0 else _all_logits(network, values, start, size)
            order = np.lexsort((-rank, row))
            top = order[np.concatenate([[True], np.diff(row[order]) != 0])]
            clean = np.flatnonzero(toxic[row] == 0)
            chosen = np.concatenate([top, rng.choice(clean, min(len(clean), len(top)), replace=False)])
            for _ in range(batches):
                batch = rng.choice(chosen, min(len(chosen), 256), replace=False)
                grad = network.gradients(*gather(values, start[batch], size[batch]), toxic[row[batch]], weight[row[batch]])
                steps += 1
                for k, g in grad.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    network.weights[k] -= 0.01 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8) + 0.001 * network.weights[k]
    # The probability curve is fitted on whole texts, scored with evidence from the other half.
    best = np.full(len(toxic), -np.inf)
    for values, start, size, row in sets:
        np.maximum.at(best, row, _all_logits(network, values, start, size))
    use = np.isfinite(best)
    z, y, w = best[use], toxic[use], weight[use] / weight[use].sum()
    scale, shift = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(scale * z + shift)
        g = np.array([(w * (p - y) * z).sum() + 1e-3 * (scale - 1), (w * (p - y)).sum() + 1e-4 * shift])
        q = w * p * (1 - p)
        h = np.array([[(q * z * z).sum() + 1e-3, (q * z).sum()], [(q * z).sum(), q.sum() + 1e-4]])
        scale, shift = np.clip(np.array([scale, shift]) - np.clip(np.linalg.solve(h, g), -1, 1), [0.05, -20], [20, 20])
    return ToxicityModel(*_evidence(features, toxic), network, float(scale), float(shift))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS
) -> ToxicityModel:
    """Fit on labelled documents, about ``sample_docs`` of each label, chosen by a hash of their id.

    Rows with a null label, id or text are left out.  One task fits the model on
    the chosen texts, and only the model reaches the driver; its size does not
    depend on that of the corpus.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter("id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = [min(1.0, sample_docs / max(1, sizes.get(k, 0))) for k in (0, 1)]
    picked = rows.filter(F.pmod(F.xxhash64("id"), F.lit(2**31)) < F.when(F.col("toxic") == 1, share[1] * 2**31).otherwise(share[0] * 2**31))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter(F.col("text").isNotNull())

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("id", "ascending"), ("text", "ascending"), ("toxic", "ascending")])
        toxic = sample.column("toxic").to_numpy().astype(np.float64)
        model = fit_texts(sample.column("text"), toxic, np.where(toxic == 1, 1 / share[1], 1 / share[0]))
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    # Stored first, so that the join knows how small the sample is: its size bounds what is broadcast.
    picked = stored(picked.distinct(), "toxicity-sample")
    sample = texts.join(F.broadcast(picked), "id").select(F.lit(0).alias("model"), "id", "text", "toxic")
    fitted = sample.groupBy("model").applyInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_texts(pa.array([], pa.string()), np.zeros(0), np.zeros(0))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from all overlapping windows of the whole text.

    Null, empty and wordless texts score 0 (or the overall share if the model
    never saw both labels).
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.scores(*_features(data, at)) for _, _, data, at in slices(texts)]
            yield pa.array(np.concatenate(parts or [np.zeros(0)]), pa.float64())

    return score(text)
