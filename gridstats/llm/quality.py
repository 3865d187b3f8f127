"""Quality classifier: a small convolutional network over bytes, in numpy.

Learned filters look at eight bytes at a time, every four bytes of the whole
text.  Their strongest responses are kept per chunk of 512 bytes, each chunk
overlapping the next by half; the mean over all chunks tells what the text is
like, the maximum what it has anywhere, and both are combined into one
probability.  Bytes enter as a few fixed numbers (kind of character plus a
code), so there are only some thousand weights to learn.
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

WIDTH, HOP, HALF = 8, 4, 256  # bytes of a filter, between its places, and of half a chunk
FILTERS = 24
WINDOWS = HALF // HOP


def _byte_codes() -> np.ndarray:
    """Six kinds of character and six drawn numbers for each byte value; byte 0 pads texts and is all zeros."""
    codes = np.zeros((256, 12), np.float32)
    chars = [chr(b) for b in range(256)]
    kinds = [
        [c.isascii() and c.isupper() for c in chars],
        [c.isascii() and c.islower() for c in chars],
        [c.isascii() and c.isdigit() for c in chars],
        [c in " \t\r\n" for c in chars],
        [c.isascii() and c.isprintable() and not c.isalnum() and c != " " for c in chars],
        [b >= 128 for b in range(256)],
    ]
    codes[:, :6] = np.array(kinds).T
    codes[:, 6:] = np.random.default_rng(1).normal(0, 0.5, (256, 6))
    codes[0] = 0
    return codes


CODES = _byte_codes()


@dataclass
class QualityModel:
    filters: np.ndarray  # (WIDTH * 12, FILTERS)
    bias: np.ndarray
    weights: np.ndarray  # mean and maximum of each filter, then how far the text fills a first chunk
    offset: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-(_pooled(self, data, offsets)["features"] @ self.weights + self.offset)))


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in whole halves, each followed by zeros; and the number of halves before each text."""
    sizes = np.diff(offsets)
    before = np.concatenate([[0], np.cumsum((sizes + WIDTH + HALF - 1) // HALF)])
    out = np.zeros(before[-1] * HALF + WIDTH, np.uint8)
    out[np.arange(len(data)) + np.repeat(before[:-1] * HALF - offsets[:-1], sizes)] = data
    return out, before


def _pooled(model: QualityModel, data: np.ndarray, offsets: np.ndarray, keep: bool = False) -> dict:
    padded, before = _padded(data, offsets)
    halves, texts = int(before[-1]), len(offsets) - 1
    top = np.empty((halves, FILTERS), np.float32)
    where = np.empty((halves, FILTERS), np.int64) if keep else None
    last = np.zeros(halves, bool)
    last[before[1:] - 1] = True
    for lo in range(0, halves, 4096):  # a long text is read piece by piece
        hi = min(halves, lo + 4096)
        codes = CODES[padded[lo * HALF : hi * HALF + WIDTH]]
        shifted = [codes[p : p + (hi - lo) * HALF].reshape(-1, WIDTH * 12) @ model.filters for p in range(0, WIDTH, HOP)]
        seen = np.stack(shifted, axis=1).reshape(hi - lo, WINDOWS, FILTERS)
        seen[last[lo:hi], -1] = -np.inf  # the only place that would reach into the next text
        if keep:
            where[lo:hi] = seen.argmax(axis=1)
        top[lo:hi] = seen.max(axis=1)
    top = np.maximum(top + model.bias, 0)
    # Two halves in a row are a chunk; a text of a single half is one chunk.
    alone = np.diff(before) == 1
    left = np.flatnonzero(~last | np.repeat(alone, np.diff(before)))
    right = np.where(last[left], left, left + 1)
    chunk = np.maximum(top[left], top[right])
    counts = np.maximum(np.diff(before) - 1, 1)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    features = np.zeros((texts, 2 * FILTERS + 2), np.float32)
    if texts:
        features[:, :FILTERS] = np.add.reduceat(chunk, starts) / counts[:, None]
        features[:, FILTERS : 2 * FILTERS] = np.maximum.reduceat(chunk, starts)
    # Few places give low maxima; the model can tell a short text from a monotonous one by its size.
    filled = np.minimum(np.diff(offsets), 2 * HALF)
    features[:, -2], features[:, -1] = filled / (2 * HALF), np.log1p(filled) / np.log1p(2 * HALF)
    return {"features": features, "padded": padded, "where": where, "top": top, "chunk": chunk, "left": left, "right": right, "counts": counts}


def _gradients(model: QualityModel, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss by filters, bias, weights and offset."""
    p = _pooled(model, data, offsets, keep=True)
    error = (1 / (1 + np.exp(-(p["features"] @ model.weights + model.offset))) - labels) / len(labels)
    text = np.repeat(np.arange(len(labels)), p["counts"])
    back = error[:, None] * model.weights
    strongest = p["chunk"] == p["features"][text, FILTERS : 2 * FILTERS]
    by_chunk = back[text, :FILTERS] / p["counts"][text][:, None] + back[text, FILTERS : 2 * FILTERS] * strongest
    by_half = np.zeros_like(p["top"])
    from_left = p["top"][p["left"]] >= p["top"][p["right"]]
    np.add.at(by_half, p["left"], by_chunk * from_left)
    np.add.at(by_half, p["right"], by_chunk * ~from_left)
    by_half *= p["top"] > 0
    place = np.arange(len(by_half))[:, None] * HALF + p["where"] * HOP
    filters = np.zeros_like(model.filters)
    for lo in range(0, len(place), 4096):  # a long text is read piece by piece
        part = place[lo : lo + 4096]
        seen = CODES[p["padded"][part[..., None] + np.arange(WIDTH)]].reshape(*part.shape, -1)
        filters = filters + np.einsum("hf,hfk->kf", by_half[lo : lo + 4096], seen)
    return [filters, by_half.sum(axis=0), p["features"].T @ error, np.array(error.sum())]


def fit_quality(texts: list[str], labels: np.ndarray, prior: float, epochs: int = 12, batch: int = 64, seed: int = 9) -> QualityModel:
    """Learn filters and weights from texts with labels 0 and 1 (equally many of both, best).

    ``prior`` is the share of label 1 among all labelled texts; it shifts the
    result so that scores are probabilities for such texts.  Without texts of
    both labels every score is the prior.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.15, (WIDTH * 12, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS + 2, np.float32), 0.0)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    shift = float(np.log(prior / (1 - prior)))
    if len(set(labels)) < 2:
        model.offset = shift
        return model
    values = [model.filters, model.bias, model.weights, np.zeros((), np.float32)]
    mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    steps = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), batch):
            rows = order[lo : lo + batch]
            data, offsets = text_bytes(pa.array([texts[i] for i in rows], pa.string()))
            step += 1
            for i, g in enumerate(_gradients(model, data, offsets, labels[rows])):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g**2
                rate = 0.02 * (1 - 0.9 * step / steps)
                values[i] = values[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-7)
            model = QualityModel(values[0].astype(np.float32), values[1].astype(np.float32), values[2].astype(np.float32), float(values[3]))
    share = float(labels.mean())
    model.offset += shift - float(np.log(share / (1 - share)))
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1500, max_bytes: int = 24_000_000) -> QualityModel:
    """Fit on a bounded sample of labelled documents outside the held-out fold; null labels don't count."""
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    shares = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    # Few enough ids to send to every task, so that no text has to move to meet its label.
    drawn = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_label) for q in (0, 1)]
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    sample = labelled_sample(texts, "quality", per_label, max_bytes)
    return fit_quality(sample["text"].tolist(), sample["quality"].to_numpy(np.float32), shares.get(1, 0) / max(1, sum(shares.values())))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``quality_score`` (0 to 1, higher: better), from the whole text alone; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            parts = [model.score(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]) for lo, hi in row_groups(offsets, 1 << 20)]
            scores = np.concatenate(parts).astype(np.float64) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "quality_score"])

    own = documents.drop("quality_score")
    return own.mapInArrow(score, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), "quality_score double"]))


def document_quality(documents: DataFrame, labels: DataFrame, good: float = 0.7) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of ``good`` on).

    A null text scores as an empty one; without labels of both kinds every
    score is the share of good ones.  Repeated rows get a row each, and an
    empty table gives an empty result.
    """
    found = score_quality(documents.select("doc_id", "text"), learn_quality(documents, labels))
    return found.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= good).cast("int").alias("predicted"))
