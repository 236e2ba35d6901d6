"""Language identification with a string kernel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import hash_sample, pack, unpack

# n-grams of these lengths count, each kind hashed to its own range.
LENGTHS = (1, 2, 3)
BUCKETS = 8192
SAMPLE_ROWS = 1200
LANDMARKS = 96
PENALTY = 1e-3
UNKNOWN = "und"
# Texts are scored in batches of so many.
BATCH = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_presence(text: str) -> np.ndarray:
    """Which n-grams the lower-case text holds, as bits over hash buckets."""
    present = np.zeros(len(LENGTHS) * BUCKETS, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashed = np.zeros(len(codes), np.uint64)
    for i, n in enumerate(range(1, max(LENGTHS) + 1)):
        if len(codes) < n:
            break
        hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :] + np.uint64(1)) * _MIX
        hashed ^= hashed >> np.uint64(29)
        if n in LENGTHS:
            present[LENGTHS.index(n) * BUCKETS + (hashed >> np.uint64(40)).astype(np.int64) % BUCKETS] = True
    return present


class LanguageKernel:
    """Kernel ridge regression, one language against the rest.

    The kernel of two texts is the number of n-grams present in both, over the
    geometric mean of the numbers in each. Nyström's method stands in for the
    kernel matrix of all training texts: texts are described by their kernels
    with a few landmark texts, whitened by the landmarks' own kernel matrix.
    """

    def __init__(self, texts: list[str], languages: list[str], landmarks: int = LANDMARKS, penalty: float = PENALTY):
        self.names = sorted(set(languages))
        present = np.array([ngram_presence(t) for t in texts], np.float32)
        # The same number of landmarks from each language, spread over its texts.
        each = max(1, landmarks // len(self.names))
        chosen = []
        for name in self.names:
            own = [i for i, x in enumerate(languages) if x == name]
            chosen += own[:: max(1, len(own) // each)][:each]
        self.landmarks = self.normal(present[chosen])
        values, vectors = np.linalg.eigh(self.landmarks @ self.landmarks.T)
        sound = values > 1e-6 * values.max()
        whiten = vectors[:, sound] / np.sqrt(values[sound])
        features = self.normal(present) @ self.landmarks.T @ whiten
        features = np.hstack([features, np.ones((len(features), 1), np.float32)])
        wanted = np.array([[1.0 if x == name else -1.0 for name in self.names] for x in languages])
        # Each language weighs the same, however many texts it has.
        weight = np.array([1 / languages.count(x) for x in languages])[:, None]
        solved = np.linalg.solve(features.T @ (weight * features) + penalty * np.eye(features.shape[1]), features.T @ (weight * wanted))
        self.weights = (whiten @ solved[:-1]).astype(np.float32)
        self.bias = solved[-1].astype(np.float32)

    @staticmethod
    def normal(present: np.ndarray) -> np.ndarray:
        return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))

    def outputs(self, texts: list[str]) -> np.ndarray:
        """Regression outputs per text and language, near 1 for the right one and -1 for others."""
        present = np.array([ngram_presence(t) for t in texts], np.float32)
        return self.normal(present) @ self.landmarks.T @ self.weights + self.bias


def train_language_kernel(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageKernel | None:
    """Fit on about ``sample_rows`` rows of ``(doc_id, text, lang)``, as many from each language.

    They are those with the lowest hashes of ``doc_id``, so reruns agree. Null
    languages and texts without a letter are left out. None without any rows.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    names = [r["lang"] for r in usable.select("lang").distinct().collect()]
    each = max(2, sample_rows // max(1, len(names)))
    rows = []
    for name in sorted(names):
        own = hash_sample(usable.where(F.col("lang") == name).select("doc_id", "text", "lang"), each, "language").collect()
        rows += sorted(own, key=lambda r: (r["doc_id"], r["text"]))
    return LanguageKernel([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify_language(docs: DataFrame, model: LanguageKernel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from ``text`` alone.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text where there is no model. The score is the best language's share of the
    outputs after a softmax. Columns of these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            readable = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))] if model.value else []
            for at in range(0, len(readable), BATCH):
                rows = readable[at : at + BATCH]
                out = np.exp(4 * model.value.outputs([texts.iloc[i] for i in rows]).astype(float))
                names[rows] = np.array(model.value.names, object)[out.argmax(1)]
                scores[rows] = out.max(1) / out.sum(1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    # Otherwise a filter on the result would run the model a second time.
    found = pack(docs, found=predict.asNondeterministic()("text"))
    return unpack(found, lang_pred=F.col("found.lang_pred"), score=F.col("found.score"))
