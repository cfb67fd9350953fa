"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed byte trigrams. Every
language has several centroids, found by clustering sample texts, and a text
takes the language of the centroid with the largest cosine. A text that is much
farther from its centroid than the language's own texts were is rejected.
Short texts lie farther from any centroid than long ones, so what a centroid
accepts depends on how many different trigrams a text has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.samples import fold, labelled_texts
from yardline.sources.tables import read_table

FEATURES = 1 << 13
UNKNOWN = "und"
#: Lengths, in trigrams, at which a centroid learns how near its texts come when they are cut short.
CUTS = tuple(2**n for n in range(1, 12))


def trigram_weights(text: str) -> np.ndarray:
    """Logarithmic counts of the text's hashed byte trigrams."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(19)
    return np.log1p(np.bincount(codes, minlength=FEATURES)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Unit centroids with their language, the trigram weights, and the least cosine that each accepts.

    ``accepted`` holds, for each centroid, numbers of different trigrams and the
    least cosine of a text with so many; values in between are interpolated.
    """

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray
    accepted: list[tuple[np.ndarray, np.ndarray]]

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, cosine and rejection of each text; a text without a letter is unknown."""
        found = []
        for start in range(0, len(texts), 64):
            part = [t if t is not None and any(map(str.isalpha, t)) else None for t in texts[start : start + 64]]
            if self.languages:
                weights = np.stack([trigram_weights(t or "") for t in part])
                cosines = _unit(weights * self.rarity) @ self.centroids.T
            for i, text in enumerate(part):
                if text is None or not self.languages:
                    found.append((UNKNOWN, 0.0, True))
                    continue
                best = int(cosines[i].argmax())
                cosine = min(1.0, max(0.0, float(cosines[i, best])))
                far = cosine < float(np.interp(np.count_nonzero(weights[i]), *self.accepted[best]))
                found.append((self.languages[best], cosine, far))
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])


def _cluster(rows: np.ndarray, clusters: int, seed: int) -> np.ndarray:
    """The unit centroids of spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(clusters, len(rows)), replace=False)]
    for _ in range(20):
        member = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[member == c].sum(axis=0) if (member == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def _accepted(counts: np.ndarray, rarity: np.ndarray, centres: np.ndarray, slack: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The least cosines that a language's centroids accept, by number of different trigrams.

    ``counts`` holds the trigram counts of the language's own texts. Each text is
    cut short by drawing some of its trigrams.
    """
    rng = np.random.default_rng(seed)
    shuffled = [rng.permutation(np.repeat(np.arange(FEATURES), row)) for row in counts]
    different, least = [0.0], [0.0]
    for length in [*CUTS, None]:
        cut = [np.bincount(trigrams[:length], minlength=FEATURES) for trigrams in shuffled if length is None or len(trigrams) >= length]
        if cut:
            vectors = _unit(np.log1p(np.stack(cut)).astype(np.float32) * rarity)
            size = float(np.median(np.count_nonzero(vectors, axis=1)))
            if size > different[-1]:
                different.append(size)
                least.append(slack * float(np.quantile((vectors @ centres.T).max(axis=1), 0.01)))
    return np.array(different), np.array(least)


def train_language_model(labelled: DataFrame, per_language: int = 400, clusters: int = 3, slack: float = 0.5) -> LanguageModel:
    """Fit on about ``per_language`` rows of each ``lang`` in (doc_id, text, lang).

    Rows with a null text or lang are not used. A language accepts cosines down
    to ``slack`` times the lowest hundredth of its own texts, cut to like length.
    """
    sample = labelled_texts(labelled, labelled, "lang", per_language)
    weigh = F.pandas_udf(lambda texts: texts.map(lambda t: trigram_weights(t).tobytes()), "binary")
    rows = sample.select("doc_id", "lang", weigh("text").alias("weights")).toPandas().sort_values("doc_id", ignore_index=True)
    if rows.empty:
        return LanguageModel([], np.zeros((0, FEATURES)), np.zeros(FEATURES), [])
    weights = np.stack([np.frombuffer(w, dtype=np.float32) for w in rows["weights"]])
    rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(weights * rarity)
    languages, centroids, accepted = [], [], []
    for seed, (language, at) in enumerate(sorted(rows.groupby("lang").indices.items())):
        centres = _cluster(vectors[at], clusters, seed)
        limits = _accepted(np.rint(np.expm1(weights[at])).astype(np.int64), rarity, centres, slack, seed)
        languages += [language] * len(centres)
        centroids += list(centres)
        accepted += [limits] * len(centres)
    return LanguageModel(languages, np.stack(centroids), rarity, accepted)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: lang_pred, score (cosine, 0 to 1), rejected.

    Null texts and texts without a letter are ``und`` with score 0 and rejected.
    Of equally near languages the first by name is taken. A column named
    ``language`` is replaced.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        # A few texts at a time, so that a batch never stands in memory as Python strings.
        parts = [model.predict(texts.slice(at, 64).to_pylist()) for at in range(0, len(texts), 64)]
        fields = pa.schema({"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()})
        found = pd.concat(parts) if parts else model.predict([])
        return pa.RecordBatch.from_pandas(found, fields, preserve_index=False).to_struct_array()

    # Called non-deterministic so that a filter on the result doesn't run the prediction a second time.
    return docs.withColumn("language", predict.asNondeterministic()(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them are held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "language.*")
