"""Language of whole texts by a small convolutional network over their bytes.

The network reads windows of a fixed length. Filters of several widths slide over the
bytes, each keeps its highest value in the window, and a softmax turns these into
languages. A text's languages are the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.joins import first_of_groups

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"
_BATCH_WINDOWS = 128


def windows_of(text: bytes, length: int = WINDOW) -> np.ndarray:
    """All bytes of a text in rows of ``length``, the last one filled up with zeros."""
    rows = np.zeros(-(-len(text) // length) * length, np.uint8)
    rows[:len(text)] = np.frombuffer(text, np.uint8)
    return rows.reshape(-1, length)


@dataclass
class LanguageModel:
    """Weights: per width a table (position in the filter, byte, filter), then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pairs(self) -> list[list[np.ndarray]]:
        """The filters by two bytes at a time, which halves the look-ups."""
        out = []
        for t in self.tables:
            out.append([(t[j][:, None] + (t[j + 1][None] if j + 1 < len(t) else np.zeros((1, 256, t.shape[2]), t.dtype)))
                        .reshape(65536, -1) for j in range(0, len(t), 2)])
        return out

    def probabilities(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """One row of probabilities for each window."""
        two = (windows[:, :-1].astype(np.int32) << 8) | windows[:, 1:]
        pooled = []
        for table, parts in zip(self.tables, pairs):
            n = windows.shape[1] - 2 * len(parts) + 1
            values = parts[0][two[:, :n]]
            for k, part in enumerate(parts[1:], 1):
                values += part[two[:, 2 * k:2 * k + n]]
            pooled.append(values.max(axis=1))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return _softmax(hidden @ self.dense + self.dense_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 42) -> LanguageModel:
    """Train on one window of each text with Adam; the same input gives the same model."""
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    x = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(x, texts):
        row[:min(WINDOW, len(text))] = np.frombuffer(text[:WINDOW], np.uint8)
    y = np.array([languages.index(v) for v in labels])
    hidden = FILTERS * len(WIDTHS)
    tables = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    model = LanguageModel(languages, tables, np.zeros(hidden, np.float32),
                          draw.normal(0, 0.1, (hidden, len(languages))).astype(np.float32),
                          np.zeros(len(languages), np.float32))
    weights = [*tables, model.bias, model.dense, model.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    steps = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = draw.permutation(len(x))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            xb, n = x[rows], len(rows)
            pooled, winners = [], []
            for t in tables:
                span = WINDOW - len(t) + 1
                values = sum(t[j][xb[:, j:j + span]] for j in range(len(t)))
                best = values.argmax(axis=1)
                winners.append(best)
                pooled.append(np.take_along_axis(values, best[:, None], axis=1)[:, 0])
            before = np.concatenate(pooled, axis=1) + model.bias
            h = np.maximum(before, 0)
            error = _softmax(h @ model.dense + model.dense_bias)
            error[np.arange(n), y[rows]] -= 1
            error /= n
            back = (error @ model.dense.T) * (before > 0)
            slopes = []
            for k, (t, best) in enumerate(zip(tables, winners)):
                slope, part = np.zeros_like(t), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(t)):  # only the winning position of each filter learns
                    np.add.at(slope[j], (np.take_along_axis(xb, best + j, axis=1), np.arange(FILTERS)[None]), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), h.T @ error, error.sum(axis=0)]
            steps += 1
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    return model


def train_language_model(labelled: DataFrame, per_language: int = 1000, seed: int = 42, id_column: str = "doc_id",
                         text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit on up to ``per_language`` labelled texts of each language, chosen by a hash of the id.

    A text gives one window from a random place. Rows with a null language or
    a text without letters are left out. The driver gets no more than these windows. When
    there is nothing to learn from, the model knows no language.
    """
    usable = labelled.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                             F.col(lang_column).alias("lang")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    spot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int")
    windows = usable.select("lang", F.xxhash64("doc_id", F.lit(seed + 1)).alias("turn"),
                            F.col("text").substr(spot + 1, F.lit(WINDOW)).cast("binary").alias("window"))
    chosen = first_of_groups(windows, "lang", [F.col("turn"), F.col("window")], per_language, "n")
    rows = chosen.orderBy("lang", "n").select("window", "lang").collect()
    return fit_language_model([bytes(r[0]) for r in rows], [r[1] for r in rows], seed=seed)


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (mean probability, 0 to 1) of each whole text.

    A null text and one without letters are ``und`` with score 0, and so is every text for a model without languages.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = model.pairs()
        for texts in batches:
            sums = np.zeros((len(texts), len(model.languages)))
            counts = np.zeros(len(texts))
            waiting, owners, size = [], [], 0

            def settle() -> None:
                if waiting:
                    windows, of = np.concatenate(waiting), np.concatenate(owners)
                    for at in range(0, len(windows), _BATCH_WINDOWS):
                        some = of[at:at + _BATCH_WINDOWS]
                        np.add.at(sums, some, model.probabilities(windows[at:at + _BATCH_WINDOWS], pairs))
                        np.add.at(counts, some, 1)

            for i, text in enumerate(texts):
                if text:
                    waiting.append(windows_of(text))
                    owners.append(np.full(len(waiting[-1]), i))
                    size += len(waiting[-1])
                    if size >= _BATCH_WINDOWS:
                        settle()
                        waiting, owners, size = [], [], 0
            settle()
            mean = sums / np.maximum(counts, 1)[:, None]
            yield pd.DataFrame({"lang": np.array(model.languages, object)[mean.argmax(axis=1)],
                                "score": np.minimum(mean.max(axis=1), 1.0)})

    judged = F.when(has_letter(text), text.cast("binary"))
    return F.when(has_letter(text), predict(judged)).otherwise(nothing)
