"""Document quality by attention over passages.

Labels belong to documents, while what spoils a document may sit in a few of its
passages.  Every passage is encoded by its characters and its repetition; a gated
attention network, learned from the document labels alone, weighs the passages, and
a logistic layer scores their weighted mean.

Defined results: null and empty texts count as one passage without words and get a
score as well; with no labelled rows every score is 0.5; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sampling import by_label

PASSAGE_WORDS = 64
#: Every ASCII sign is a class of its own; lower case, upper case, digits and all other bytes share one each.
_CLASS = np.array([
    0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b >= 128 else b - 32 + 4 if 32 <= b < 48 else
    b - 58 + 20 if 58 <= b < 65 else b - 91 + 27 if 91 <= b < 97 else b - 123 + 33 if 123 <= b < 127 else 37 for b in range(256)])
WIDTH = 38 + 4


def encode(text: str | None) -> np.ndarray:
    """One row per passage of up to 64 words: shares of character classes, distinct
    words, repeated neighbours, word length and passage length."""
    words = (text or "").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), WIDTH), dtype=np.float32)
    for row, at in enumerate(range(0, len(words), PASSAGE_WORDS)):
        part = words[at : at + PASSAGE_WORDS]
        data = np.frombuffer(" ".join(part).encode("utf-8", "replace"), dtype=np.uint8)
        out[row, :38] = np.bincount(_CLASS[data], minlength=38) / len(data)
        out[row, 38:] = (len(set(part)) / len(part), sum(map(str.__eq__, part, part[1:])) / len(part),
                         min(len(data) / len(part), 40) / 10, len(part) / PASSAGE_WORDS)
    return out


class AttentionModel:
    """Gated attention pooling and a logistic layer, in plain matrix products."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)
        self.p = {"v": rng.normal(0, 0.2, (WIDTH, hidden)), "u": rng.normal(0, 0.2, (WIDTH, hidden)),
                  "w": rng.normal(0, 0.2, hidden), "c": np.zeros(WIDTH), "b": np.zeros(1)}

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        p = self.p
        t, s = np.tanh(x @ p["v"]), 1 / (1 + np.exp(-np.clip(x @ p["u"], -30, 30)))
        e = (t * s) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * x, starts)
        return t, s, a, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.zeros(0)
        sizes = np.array([len(b) for b in bags])
        x = np.clip((np.concatenate(bags) - self.mean) / self.scale, -8, 8)
        return self._forward(x, np.cumsum(sizes) - sizes, sizes)[-1]

    def learn(self, bags: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, steps: int = 250, rate: float = 0.03) -> None:
        sizes = np.array([len(b) for b in bags])
        x = np.concatenate(bags).astype(float)
        self.mean, self.scale = x.mean(0), np.maximum(x.std(0), 1e-3)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        starts = np.cumsum(sizes) - sizes
        weights = weights / weights.sum()
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            p = self.p
            t, s, a, z, guess = self._forward(x, starts, sizes)
            off = weights * (guess - labels)
            pull = np.repeat(off, sizes) * (x @ p["c"])
            e = a * (pull - np.repeat(np.add.reduceat(a * pull, starts), sizes))
            g = e[:, None] * p["w"]
            grads = {"c": z.T @ off + 1e-4 * p["c"], "b": np.array([off.sum()]), "w": (t * s).T @ e,
                     "v": x.T @ (g * s * (1 - t**2)), "u": x.T @ (g * t * s * (1 - s))}
            for k, grad in grads.items():
                m, v = (0.9 * moment[k][0] + 0.1 * grad, 0.99 * moment[k][1] + 0.01 * grad**2)
                moment[k] = (m, v)
                p[k] = p[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [encode(text).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.float64()), batch.column("weight"),
             pa.array(out, pa.binary())], ["doc_id", "label", "weight", "passages"])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 2400) -> AttentionModel:
    """Learn from at most ``sample_rows`` labelled documents, with all passages of each.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1).
    """
    chosen = by_label(labels.where("label is not null"), "label", sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        _passages, "doc_id string, label double, weight double, passages binary").collect()
    rows.sort()
    model = AttentionModel()
    if rows:
        model.learn([np.frombuffer(r["passages"], np.float32).reshape(-1, WIDTH) for r in rows],
                    np.array([r["label"] for r in rows]), np.array([r["weight"] for r in rows]))
    return model


def score(docs: DataFrame, model: AttentionModel, words_at_once: int = 100_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from all its passages."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bags, rows = [], [], 0
            for text in batch.column("text").to_pylist():
                bags.append(encode(text))
                rows += len(bags[-1])
                if rows * PASSAGE_WORDS >= words_at_once:
                    found.append(model.scores(bags))
                    bags, rows = [], 0
            found.append(model.scores(bags))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, schema)
