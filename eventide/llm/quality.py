"""Quality scores by attention-based multiple-instance learning.

A text is a bag of passages. Every passage is encoded from its characters and
words; gated attention weighs the passages; the weighted sum of their encodings is
scored. Only whole texts carry labels: the attention weights, the encoder and the
scoring layer are learned together from them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.hashing import text_slices, word_hashes
from eventide.llm.labelled import MAX_TRAINING_ROWS, sigmoid, training_sample

PASSAGE_WORDS = 100
WIDTH = 16

_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!", b"?",
    b"|", b"*#$%&@^~", b"_=+<>/\\{}[]", b"'\"()-`", bytes(range(0xC0, 0x100)), bytes(range(0x80, 0xC0)),
]
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i
_N_CLASSES = len(_CLASSES) + 1
N_FEATURES = _N_CLASSES + 6


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Describe each passage of PASSAGE_WORDS words of every text by the shares of its
    kinds of characters, its word lengths and how often words repeat.

    Returns the passages' features and the offsets of the texts in them. A text
    without words has one passage.
    """
    parts, counts = [], []
    for _, _, data, offsets in text_slices(texts):
        hashes, rows, starts, ends = word_hashes(data, offsets)
        words = np.diff(rows)
        per_text = np.maximum(-(-words // PASSAGE_WORDS), 1)
        first = np.concatenate(([0], np.cumsum(per_text)))
        order = np.arange(first[-1]) - np.repeat(first[:-1], per_text)
        word_at = np.repeat(rows[:-1], per_text) + order * PASSAGE_WORDS
        begin = np.where(order == 0, np.repeat(offsets[:-1], per_text), np.append(starts, len(data))[np.minimum(word_at, len(starts))])
        size = np.diff(np.append(begin, len(data)))
        kind = np.repeat(np.arange(len(begin)) * _N_CLASSES, size) + _CLASS_OF[data]
        shares = np.bincount(kind, minlength=len(begin) * _N_CLASSES).reshape(-1, _N_CLASSES) / np.maximum(size, 1)[:, None]
        n = np.diff(np.append(word_at, len(hashes)))
        owner = np.repeat(np.arange(len(n)), n)
        length = (ends - starts).astype(float)
        total = lambda x, owner=owner, n=n: np.bincount(owner, weights=x, minlength=len(n)) / np.maximum(n, 1)
        mean = total(length)
        extra = [mean / 10, np.sqrt(np.maximum(total(length**2) - mean**2, 0)) / 10, np.log1p(n) / 5]
        for lag in (1, 2, 3):
            same = np.zeros(len(hashes))
            same[lag:] = (hashes[lag:] == hashes[:-lag]) & (owner[lag:] == owner[:-lag])
            extra.append(total(same))
        parts.append(np.column_stack([shares, *extra]).astype(np.float32))
        counts.append(per_text)
    if not parts:
        return np.zeros((0, N_FEATURES), dtype=np.float32), np.zeros(1, dtype=np.int64)
    return np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the features and the layers' weights."""

    mean: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]

    def scores(self, texts: pa.Array) -> np.ndarray:
        x, bags = passages(texts)
        if not len(texts):
            return np.zeros(0)
        return _forward(self.layers, np.clip((x - self.mean) / self.scale, -8, 8), bags)["score"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them within each bag (texts have no empty bag) and score the sums."""
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["attend"]), sigmoid(h @ w["gate"])
    logit = (t * g) @ w["weigh"]
    size = np.diff(bags)
    e = np.exp(logit - np.repeat(np.maximum.reduceat(logit, bags[:-1]), size))
    a = e / np.repeat(np.add.reduceat(e, bags[:-1]), size)
    z = np.add.reduceat(h * a[:, None], bags[:-1])
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": sigmoid(z @ w["score"] + w["score_bias"][0])}


def _slopes(w: dict[str, np.ndarray], x: np.ndarray, bags: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss of some bags."""
    f = _forward(w, x, bags)
    size = np.diff(bags)
    error = (f["score"] - target) / len(target)
    of_z = np.repeat(error[:, None] * w["score"], size, axis=0)
    of_a = (of_z * f["h"]).sum(axis=1)
    of_logit = f["a"] * (of_a - np.repeat(np.add.reduceat(of_a * f["a"], bags[:-1]), size))
    of_t = of_logit[:, None] * w["weigh"] * f["g"] * (1 - f["t"] ** 2)
    of_g = of_logit[:, None] * w["weigh"] * f["t"] * f["g"] * (1 - f["g"])
    of_h = (of_z * f["a"][:, None] + of_t @ w["attend"].T + of_g @ w["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ of_h, "encode_bias": of_h.sum(axis=0), "attend": f["h"].T @ of_t, "gate": f["h"].T @ of_g,
        "weigh": (f["t"] * f["g"]).T @ of_logit, "score": f["z"].T @ error, "score_bias": error.sum(keepdims=True),
    }


def train(x: np.ndarray, bags: np.ndarray, target: np.ndarray, steps: int = 600, batch: int = 256, seed: int = 7) -> dict:
    """Fit all layers with Adam on random batches of bags."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], WIDTH), "encode_bias": (WIDTH,), "attend": (WIDTH, WIDTH), "gate": (WIDTH, WIDTH), "weigh": (WIDTH,), "score": (WIDTH,), "score_bias": (1,)}
    w = {k: rng.normal(0, 0 if "bias" in k else 0.3, s) for k, s in shapes.items()}
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(target), min(batch, len(target)))
        size = np.diff(bags)[chosen]
        own = np.concatenate(([0], np.cumsum(size)))
        rows = np.repeat(bags[chosen] - own[:-1], size) + np.arange(own[-1])
        for k, slope in _slopes(w, x[rows], own, target[chosen]).items():
            slope = slope + 1e-4 * w[k]
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            w[k] -= 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return w


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on at most ``max_rows`` labelled texts that are not held out, each
    with all its passages; only their features come to the driver, 88 bytes for 100 words.

    Without labelled texts every score is 0.5; with one label only, scores lean to it.
    Repeated rows count as one label and as often as the text occurs.
    """

    def described(batches):
        for batch in batches:
            x, bags = passages(batch.column("text"))
            rows = [x[a:b].tobytes() for a, b in zip(bags[:-1], bags[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], names=["passages", "label"])

    sample = training_sample(documents, labels, label, max_rows, id_col, text_col)
    got = sample.mapInArrow(described, "passages binary, label int").toArrow()
    bags = [np.frombuffer(b, dtype=np.float32).reshape(-1, N_FEATURES) for b in got["passages"].to_pylist()]
    if not bags:
        zeros = {"encode": (N_FEATURES, 1), "encode_bias": 1, "attend": (1, 1), "gate": (1, 1), "weigh": 1, "score": 1, "score_bias": 1}
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), {k: np.zeros(s) for k, s in zeros.items()})
    x = np.concatenate(bags).astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
    offsets = np.concatenate(([0], np.cumsum([len(b) for b in bags])))
    layers = train(np.clip((x - mean) / scale, -8, 8), offsets, got["label"].to_numpy().astype(float))
    return QualityModel(mean, scale, layers)


def score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; a null text counts as empty."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return quality(text)
