"""Language identification with a string kernel.

Two texts are similar by the share of character n-grams (one to three characters)
that both contain.  Landmark texts approximate the kernel (Nyström), and one ridge
regression per language learns from the similarities to them.  Texts of any length
are compared in blocks, whose scores are averaged, so long texts keep their profile.

Defined results: null text and text without a letter are ``und`` with score 0; with
no labelled rows every text is ``und``; repeated rows get equal answers.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sampling import by_label

BINS = 1 << 13
BLOCK_CHARS = 2048
UNKNOWN = "und"
_MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def profiles(text: str) -> np.ndarray:
    """One row per block of the text: which hashed n-grams of 1 to 3 characters it has."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    out = np.zeros((max(1, -(-len(codes) // BLOCK_CHARS)), BINS), dtype=bool)
    for row, at in enumerate(range(0, len(codes), BLOCK_CHARS)):
        block = codes[at : at + BLOCK_CHARS]
        grams = block * _MIX[0]
        out[row, (grams ^ (grams >> np.uint32(15))) % BINS] = True
        for n in (1, 2):
            grams = grams[:-1] * _MIX[n] + block[n:] * _MIX[0]
            out[row, (grams ^ (grams >> np.uint32(15))) % BINS] = True
    return out


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both counts, as one matrix product."""
    rows = rows.astype(np.float32)
    norms = np.sqrt(np.outer(rows.sum(1), landmarks.sum(1)))
    return rows @ landmarks.T / np.maximum(norms, 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # packed bits
    weights: np.ndarray

    def score(self, blocks: np.ndarray) -> np.ndarray:
        """Score of every language for every block."""
        marks = np.unpackbits(self.landmarks, axis=1, count=BINS).astype(np.float32)
        return _kernel(blocks, marks) @ self.weights


def _sampled_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        keep = [(lang, profiles(t)) for t, lang in zip(texts, langs) if has_letter(t)]
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang for lang, _ in keep], pa.string()),
            "bits": pa.array([np.packbits(p[len(p) // 2]).tobytes() for _, p in keep], pa.binary()),
        })


def fit(labelled: DataFrame, sample_rows: int = 2400, landmarks: int = 240, ridge: float = 1e-2) -> LanguageModel:
    """Learn from at most ``sample_rows`` rows of ``doc_id``, ``text`` and ``lang``,
    equal shares of each language; the middle block of each text is the example."""
    chosen = by_label(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"), "lang", sample_rows)
    rows = chosen.select("text", "lang").mapInArrow(_sampled_profiles, "lang string, bits binary").collect()
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, BINS // 8), np.uint8), np.zeros((0, 0)))
    packed = np.stack([np.frombuffer(r["bits"], np.uint8) for r in rows])
    truth = np.array([[1.0 if r["lang"] == x else -1.0 for x in languages] for r in rows])
    marks = packed[np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))]
    every, few = (np.unpackbits(x, axis=1, count=BINS).astype(np.float32) for x in (packed, marks))
    near, among = _kernel(every, few).astype(float), _kernel(few, few).astype(float)
    system = near.T @ near + ridge * among * len(rows) / len(marks) + 1e-6 * np.eye(len(marks))
    return LanguageModel(languages, marks, np.linalg.solve(system, near.T @ truth).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, rows_at_once: int = 256) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(model.landmarks, axis=1, count=BINS).astype(np.float32)

        def judged(texts: list[str | None]) -> Iterator[tuple[str, float]]:
            totals = np.zeros((len(texts), len(model.languages)))
            waiting, owners = [], []

            def flush() -> None:
                if waiting:
                    np.add.at(totals, owners, _kernel(np.concatenate(waiting), marks) @ model.weights)
                    waiting.clear()
                    owners.clear()

            counts = np.ones(len(texts))
            known = [bool(model.languages) and has_letter(t) for t in texts]
            for i, text in enumerate(texts):
                for at in range(0, len(text) if known[i] else 0, BLOCK_CHARS * rows_at_once):
                    rows = profiles(text[at : at + BLOCK_CHARS * rows_at_once])
                    waiting.append(rows)
                    owners.extend([i] * len(rows))
                    counts[i] += len(rows)
                    if len(owners) >= rows_at_once:
                        flush()
            flush()
            for i, row in enumerate(totals / np.maximum(counts - 1, 1)[:, None]):
                if not known[i]:
                    yield UNKNOWN, 0.0
                    continue
                share = np.exp(4 * (row - row.max()))
                yield model.languages[int(row.argmax())], float(1 / share.sum())

        for batch in batches:
            found = list(judged(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, schema)
