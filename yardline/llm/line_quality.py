"""Document quality from a conditional random field over lines.

A linear-chain conditional random field labels every line good or bad from
features of the line and its two neighbours. The forward-backward algorithm
gives each line's probability of being good; their mean, weighted by length, is
the document's. Training lines take the label of their document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.samples import fold, labelled_texts
from yardline.sources.tables import read_table

UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
MARKUP, STRESS = b"#*$%&|<>{}[]=_~^\\", b"!?"
LINE_FEATURES = 8


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the text's lines that have a word."""
    rows, lengths = [], []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, count = len(line), len(words)
        share = [(1 - len(line.translate(None, delete=kind)) / size) ** 0.5 for kind in (UPPER, DIGITS, MARKUP, STRESS)]
        variety = np.log1p(len(set(words))) / np.log1p(count)
        follows = sum(a == b for a, b in zip(words, words[1:], strict=False)) / count
        rows.append([1.0, *share, variety, follows, min(1.0, np.log1p(count) / 8)])
        lengths.append(size)
    return np.array(rows, dtype=float).reshape(-1, LINE_FEATURES), np.array(lengths, dtype=float)


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it; zeros at the ends."""
    none = np.zeros((1, rows.shape[1]))
    return np.hstack([rows, np.vstack([none, rows[:-1]])[: len(rows)], np.vstack([rows[1:], none])[: len(rows)]])


@dataclass
class LineField:
    """Weights of the good state, the chain's transition scores, and the curve for whole documents."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 8.0
    centre: float = 0.5

    def marginals(self, lines: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Each line's probability of being good, and the expected transitions of all chains.

        Chains advance together, longest first, so a step handles all that are still running.
        """
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        longest = len(lines[order[0]]) if lines else 0
        sizes = np.array([len(lines[i]) for i in order])
        alive = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(longest)]  # chains that reach line t
        scores = [lines[i] @ self.weights for i in order]
        step = np.exp(self.transitions)
        local, forward = [], []
        for t in range(longest):
            good = np.clip(np.array([scores[i][t] for i in range(alive[t])]), -30, 30)
            local.append(np.column_stack([np.ones(len(good)), np.exp(good)]))
            at = local[t] if t == 0 else local[t] * (forward[t - 1][: alive[t]] @ step)
            forward.append(at / at.sum(axis=1, keepdims=True))
        out = [np.empty(size) for size in sizes]
        expected, behind = np.zeros((2, 2)), np.ones((len(order), 2))
        for t in reversed(range(longest)):
            both = forward[t] * behind[: alive[t]]
            both /= both.sum(axis=1, keepdims=True)
            for i in range(alive[t]):
                out[i][t] = both[i, 1]
            if t:
                ahead = local[t] * behind[: alive[t]]
                pair = forward[t - 1][: alive[t], :, None] * step * ahead[:, None, :]
                expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                behind[: alive[t]] = ahead @ step.T
                behind /= behind.sum(axis=1, keepdims=True)
        back = np.argsort(order)
        return [out[i] for i in back], expected

    def means(self, measured: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
        """The mean probability of each text's lines (features, lengths), weighted by length; 0 without a line."""
        chains, _ = self.marginals([with_neighbours(rows) for rows, _ in measured])
        return [float(p @ size / size.sum()) if len(p) else 0.0 for p, (_, size) in zip(chains, measured, strict=True)]

    def document_means(self, texts: list[str | None]) -> np.ndarray:
        """The weighted mean probability of each text's lines."""
        parts = [self.means([line_features(t) for t in texts[start : start + 512]]) for start in range(0, len(texts), 512)]
        return np.array([mean for part in parts for mean in part], dtype=float)

    def score(self, means: np.ndarray) -> np.ndarray:
        """Document means as scores from 0 to 1."""
        return 1 / (1 + np.exp(-self.slope * (means - self.centre)))


def fit_line_field(
    measured: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 150, rate: float = 0.3, ridge: float = 1e-4, threshold: float = 0.3
) -> LineField:
    """Maximise the likelihood of the line labels by gradient steps; both labels weigh the same.

    ``measured`` holds the ``line_features`` of each document, ``good`` its label.
    The documents' curve passes ``threshold`` halfway between the two labels' means.
    """
    chains = [(with_neighbours(rows), label) for (rows, _), label in zip(measured, good, strict=True) if len(rows)]
    field = LineField(np.zeros(3 * LINE_FEATURES), np.zeros((2, 2)))
    moments = [np.zeros_like(field.weights), np.zeros_like(field.transitions)]
    groups = [[lines for lines, label in chains if label == wanted] for wanted in (0, 1)]
    for turn in range(rounds):
        pace = rate / (1 + turn / 20)
        ascent, moves = -ridge * field.weights, -ridge * field.transitions
        for wanted, lines in enumerate(groups):
            found, expected = field.marginals(lines)
            total = sum(map(len, lines))
            ascent = ascent + sum(rows.T @ (wanted - p) for rows, p in zip(lines, found, strict=True)) / total
            same = np.zeros((2, 2))
            same[wanted, wanted] = total - len(lines)
            moves = moves + (same - expected) / total
        for i, change in enumerate((ascent, moves)):
            moments[i] = 0.9 * moments[i] + 0.1 * change**2
        field.weights = field.weights + pace * ascent / (np.sqrt(moments[0]) + 1e-3)
        field.transitions = np.clip(field.transitions + pace * moves / (np.sqrt(moments[1]) + 1e-3), -3, 3)
    means = np.array(field.means(measured))
    border = (np.quantile(means[good == 0], 0.95) + np.quantile(means[good == 1], 0.02)) / 2
    field.centre = float(border - np.log(threshold / (1 - threshold)) / field.slope)
    return field


def train_line_field(docs: DataFrame, labels: DataFrame, per_class: int = 600) -> LineField | None:
    """Fit on about ``per_class`` documents of each label in ``labels`` (doc_id, quality: 0 or 1).

    Null texts and labels are not used. Without rows of both labels there is no
    model. Lines are measured where the texts are; the driver gets their features only.
    """

    @F.pandas_udf("features binary, lengths binary")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.astype(np.float32).tobytes() for part in line_features(t)] for t in texts], columns=["features", "lengths"])

    sample = labelled_texts(docs, labels, "quality", per_class).select("doc_id", "quality", measure("text").alias("lines"))
    rows = sample.select("doc_id", "quality", "lines.*").toPandas().sort_values("doc_id")
    if rows["quality"].nunique() < 2:
        return None
    numbers = [[np.frombuffer(part, np.float32).astype(float) for part in rows[c]] for c in ("features", "lengths")]
    measured = [(features.reshape(-1, LINE_FEATURES), lengths) for features, lengths in zip(*numbers, strict=True)]
    return fit_line_field(measured, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: LineField | None, threshold: float = 0.3) -> DataFrame:
    """``docs`` (text, ...) with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Null texts and texts without a word score as entirely bad. Without a model
    nothing can be told apart: every score is one half.
    """
    if model is None:
        score = F.lit(0.5)
    else:
        score = F.pandas_udf(lambda texts: pd.Series(model.score(model.document_means(texts.tolist()))), "double")("text")
    return docs.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of them are held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return score_quality(docs, train_line_field(docs, labels)).select("doc_id", "held_out", "score", "predicted")
