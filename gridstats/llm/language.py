"""Language identification by nearest centroid.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and scaled to
length one.  Every language has several centroids, found by clustering its
texts, since one average blurs different kinds of text.  A text gets the
language of the centroid nearest by cosine; one that is far from it, compared
with the texts that its language was learned from, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.samples import held_out, labelled_sample
from gridstats.llm.textbytes import row_groups, sliced, text_bytes

SIZE = 4096  # hashed trigrams
SEGMENT = 1 << 20  # bytes counted at once
JUDGED = 50  # trigrams from which on a text can be rejected
FAR, PART = 0.01, 1 / 3  # a text is far with less than this part of the similarity that all but these texts have

# Bytes as the trigrams see them: ASCII letters in lower case, parts of other letters as they are, the rest as a gap.
_SEEN = np.arange(256, dtype=np.uint32)
_SEEN[ord("A") : ord("Z") + 1] += 32
_SEEN[[b for b in range(128) if not chr(b).isalpha()]] = 0


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed trigram counts, one row per text; the whole text counts, segment by segment."""
    rows = len(offsets) - 1
    out = np.zeros((rows, SIZE), np.float32)
    for start in range(0, len(data) - 2, SEGMENT):
        part = _SEEN[data[start : start + SEGMENT + 2]]
        gram = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA6B + part[2:] * 0xC2B2AE35).astype(np.uint32)
        first = int(np.searchsorted(offsets, start, side="right")) - 1
        last = int(np.searchsorted(offsets, start + len(gram), side="left"))
        row = np.repeat(np.arange(first, last), np.diff(np.clip(offsets[first : last + 1], start, start + len(gram))))
        inside = np.arange(start + 2, start + 2 + len(gram)) < offsets[row + 1]  # none spans two texts
        inside &= (part[:-2] | part[1:-1] | part[2:]) > 0
        cell = (row - first) * SIZE + (gram >> 20)
        out[first:last] += np.bincount(cell[inside], minlength=(last - first) * SIZE).reshape(-1, SIZE)
    return out


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    idf: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray  # of each centroid: less similar texts are rejected, unless too short to judge

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroid and cosine of the nearest one for every row of trigram counts."""
        cosine = _scaled(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def _clusters(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(12):
        own = (x @ centres.T).argmax(axis=1)
        centres = _scaled(np.stack([x[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit_languages(texts: list[str], languages: list[str], clusters: int = 4, seed: int = 3) -> LanguageModel:
    """Learn centroids from labelled texts; texts without letters are passed over."""
    counts = lambda some: trigram_counts(*text_bytes(pa.array(some, pa.string())))
    found, grams = np.zeros(SIZE, np.int64), np.zeros(len(texts))
    for lo in range(0, len(texts), 500):
        part = counts(texts[lo : lo + 500])
        found += np.count_nonzero(part, axis=0)
        grams[lo : lo + 500] = part.sum(axis=1)
    idf = np.log((1 + len(texts)) / (1 + found)).astype(np.float32) + 1
    rng, names, centres, floors = np.random.default_rng(seed), [], [np.zeros((0, SIZE), np.float32)], []
    # One language at a time: its matrix is the largest thing the driver holds.
    for language in sorted({name for name, n in zip(languages, grams) if n}):
        rows = [i for i, name in enumerate(languages) if name == language and grams[i]]
        x = np.empty((len(rows), SIZE), np.float32)
        for lo in range(0, len(rows), 500):
            x[lo : lo + 500] = counts([texts[i] for i in rows[lo : lo + 500]])
        np.log1p(x, out=x)
        x *= idf
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
        own = _clusters(x, clusters, rng)
        names += [language] * len(own)
        centres.append(own)
        # A quantile, so that a few odd or mislabelled texts do not open a language to all others.
        nearest = (x @ own.T).max(axis=1)[grams[rows] >= JUDGED]
        floors += [PART * float(np.quantile(nearest, FAR)) if len(nearest) else 0.0] * len(own)
    return LanguageModel(names, idf, np.concatenate(centres).astype(np.float32), np.array(floors))


def learn_languages(documents: DataFrame, per_language: int = 2000, max_bytes: int = 40_000_000) -> LanguageModel:
    """Fit on a bounded sample of the documents outside the held-out fold that name their language."""
    sample = labelled_sample(documents.where(~held_out()), "lang", per_language, max_bytes)
    return fit_languages(sample["text"].tolist(), sample["lang"].tolist())


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_accepted``.

    Every row gets a result from its whole text alone.  A null or empty text,
    or one without a letter, is ``und`` with score 0 and not accepted; so is
    every text when no language was learned.  A text of a few words is never
    rejected for its distance.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            names, scores, kept = [], [], []
            for first, last in row_groups(offsets, SEGMENT):
                for lo in range(first, last, 512):
                    hi = min(last, lo + 512)
                    counts = trigram_counts(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                    best, cosine = model.nearest(counts) if model.languages else ([None] * (hi - lo), np.zeros(hi - lo))
                    names += [model.languages[b] if b is not None else "und" for b in best]
                    scores.append(cosine)
                    kept.append((counts.sum(axis=1) < JUDGED) | (cosine >= model.floors[best] if model.languages else False))
            letters = np.array(batch.column("__letters").to_pylist(), bool)
            score = np.where(letters, np.concatenate(scores) if scores else np.zeros(0), 0.0).astype(np.float64)
            near = np.concatenate(kept) if kept else np.zeros(0, bool)
            accepted = letters & near & bool(model.languages)
            name = [n if has else "und" for n, has in zip(names, letters)]
            found = {"lang_pred": pa.array(name, pa.string()), "lang_score": pa.array(score), "lang_accepted": pa.array(accepted)}
            given = {c: batch.column(c) for c in batch.schema.names if c != "__letters"}
            yield pa.RecordBatch.from_pydict({**given, **found})

    own = documents.drop("lang_pred", "lang_score", "lang_accepted")
    marked = own.withColumn("__letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), "lang_pred string, lang_score double, lang_accepted boolean"])
    return marked.mapInArrow(predict, schema)


def document_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, accepted.

    The prediction reads only the text; ``lang`` serves for learning alone.
    """
    model = learn_languages(documents)
    found = predict_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
