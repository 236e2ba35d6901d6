"""Toxicity scores from a recurrent network over word and character evidence."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import hash_sample, pack, unpack
from synscope.llm.recurrent import AttentionGru, sigmoid

WINDOW = 16
STEP = 8
SAMPLE_ROWS = 12_000
TABLE = 1 << 18
# Documents of average make-up that each piece of evidence is mixed with.
CAUTION = 5.0
# Windows that the network reads at once.
BATCH = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
# ASCII letters and all characters beyond ASCII make up words.
_IN_WORD = np.array([chr(c).isalpha() for c in range(128)] + [True])


def _table_row(mixed: np.ndarray) -> np.ndarray:
    return ((mixed * _MIX) >> np.uint64(46)).astype(np.int32)


def parts(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of the words and of the 4-grams of a text, and each word's first 4-gram.

    4-grams start at a word's characters or at the gap before it.
    """
    codes = np.frombuffer((" " + (text or "").lower() + "    ").encode("utf-32-le", "surrogatepass"), "<u4")
    inside = _IN_WORD[np.minimum(codes, 128)]
    codes = np.where(inside, codes, 0).astype(np.uint64)
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])  # the gap before each word
    if not len(starts):
        return np.empty(0, np.int32), np.empty(0, np.int32), starts
    a, b, c, d = codes[:-3], codes[1:-2], codes[2:-1], codes[3:]
    grams = _table_row(a + (b << np.uint64(16)) + (c << np.uint64(32)) + (d << np.uint64(48)) + (b * c + d))
    # Each character counts by its distance from the gap, so the order matters.
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    words = _table_row(np.add.reduceat(codes * (_MIX * (2 * place.astype(np.uint64) + np.uint64(1)) | np.uint64(1)), starts))
    return words, grams, starts


class ToxicityModel:
    """Evidence tables and the network that reads them, fitted on labelled texts.

    Half of the texts count how often each word and character 4-gram comes with
    a toxic label. The network learns from the other half what such evidence in
    a row of words is worth, so it doesn't trust what only the first half knew.
    """

    def __init__(self, texts: list[str | None], labels: list[int]):
        found = [parts(t) for t in texts[::2]]
        toxic = np.array(labels[::2], bool)
        self.words = self.evidence([w for w, _, _ in found], toxic)
        self.grams = self.evidence([g for _, g, _ in found], toxic)
        windows = [self.windows(t) for t in texts[1::2]]
        wanted = np.array(labels[1::2], np.float32)
        self.network = AttentionGru(3)
        self.slope, self.shift = 1.0, 0.0
        if not len(wanted):
            return
        # A label says only that some window is toxic: learn from the most telling one, twice over.
        strongest = lambda score: np.array([w[np.argmax(score(w))] for w in windows])
        self.network.fit(strongest(lambda w: w[:, :, :2].max(axis=1).sum(axis=1)), wanted)
        self.network.fit(strongest(self.network.scores), wanted, steps=300)
        self.calibrate(np.array([self.network.scores(w).max() for w in windows], float), wanted)

    @staticmethod
    def evidence(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        """Log-odds of the toxic label for texts that hold each table row, against all texts."""
        counts = np.zeros((2, TABLE))
        for row, label in zip(rows, toxic):
            counts[int(label), np.unique(row)] += 1
        share = min(max(toxic.mean() if len(toxic) else 0.5, 0.01), 0.99)
        odds = (counts[1] + CAUTION * share) / (counts[0] + CAUTION * (1 - share))
        return np.log(odds * (1 - share) / share).astype(np.float32)

    def calibrate(self, scores: np.ndarray, wanted: np.ndarray) -> None:
        """Turn a text's highest score into a probability, by Newton's method with a slight penalty."""
        x = np.stack([scores, np.ones_like(scores)], axis=1)
        w = np.array([1.0, 0.0])
        for _ in range(30):
            p = sigmoid(x @ w)
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            w -= np.linalg.solve(hessian, x.T @ (p - wanted) + 0.1 * (w - [1.0, 0.0]))
        self.slope, self.shift = float(max(w[0], 0.01)), float(w[1])

    def windows(self, text: str | None) -> np.ndarray:
        """Inputs of the windows that start at every ``STEP``-th word: word evidence, highest and mean 4-gram evidence."""
        words, grams, starts = parts(text)
        count = max(1, -(-(len(words) - WINDOW) // STEP) + 1)
        inputs = np.zeros(((count - 1) * STEP + WINDOW, 3), np.float32)
        if len(words):
            seen = self.grams[grams]
            inputs[: len(words), 0] = self.words[words]
            inputs[: len(words), 1] = np.maximum.reduceat(seen, starts)
            inputs[: len(words), 2] = np.add.reduceat(seen, starts) / np.diff(np.append(starts, len(seen)))
        return np.lib.stride_tricks.sliding_window_view(inputs, WINDOW, axis=0)[::STEP].transpose(0, 2, 1)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        best, waiting, sizes = [], [], []

        def flush() -> None:
            if waiting:
                rows = np.concatenate(waiting)
                scores = np.concatenate([self.network.scores(rows[i : i + BATCH]) for i in range(0, len(rows), BATCH)])
                best.extend(np.maximum.reduceat(scores, np.cumsum([0, *sizes[:-1]])))
                waiting.clear(), sizes.clear()

        for text in texts:
            waiting.append(self.windows(text))
            sizes.append(len(waiting[-1]))
            if sum(sizes) >= BATCH:
                flush()
        flush()
        return sigmoid(self.slope * np.array(best, float) + self.shift)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the texts of at most ``sample_rows`` of the ``labels``, drawn by a hash of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. Null labels are left out. Without any, every score is the same.
    """
    sample = hash_sample(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), sample_rows, "toxicity")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["doc_id"], r["text"] or ""))
    return ToxicityModel([r["text"] for r in rows], [int(r["toxic"] > 0) for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to ``docs``, from ``text`` alone.

    Windows of ``WINDOW`` words start at every ``STEP``-th word, and the highest
    score counts. Null, empty and wordless texts are one empty window. A column ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.value.probabilities(texts.tolist()))

    return unpack(pack(docs, found=score("text")), score=F.col("found"))
