"""Document quality from a conditional random field over lines.

Each line is good or bad. Its features, and those of the lines before and after it, speak for one or the other,
and a chain links each line's label to the next. A document's score is the mean probability of its lines to be
good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import SPACED_WORDS, byte_class, hash_words, row_blocks, utf8_parts

_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_CLASSES = (
    _LETTERS,
    byte_class((0x41, 0x5A)),
    byte_class((0x30, 0x39)),
    byte_class((0x20, 0x20), (0x09, 0x09), (0x0B, 0x0D)),
    byte_class((0x21, 0x21), (0x3F, 0x3F)),
    byte_class((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B)),
    byte_class((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
)
FEATURES = len(_CLASSES) + 5


@dataclass
class Lines:
    """The lines of a block of texts: a row of features each, their bytes, and where each text's begin."""

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Features of every line; an empty text is one empty line."""
    block, edges = data[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]
    # A line begins with its text, or behind a line feed; an empty text begins where the next one does.
    breaks = np.flatnonzero(block == 0x0A) + 1
    starts = np.concatenate([edges[:-1], breaks[~np.isin(breaks, edges[1:])]])
    owner = np.concatenate([np.arange(len(edges) - 1), np.searchsorted(edges[1:], breaks[~np.isin(breaks, edges[1:])], side="right")])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    sizes = np.diff(np.append(starts, len(block)))
    full = sizes > 0
    counts = np.zeros((len(starts), len(_CLASSES)))
    for i, table in enumerate(_CLASSES):
        if full.any():
            counts[full, i] = np.add.reduceat(table[block].astype(np.uint32), starts[full])
    own = np.empty((len(starts), FEATURES))
    own[:, : len(_CLASSES)] = counts / np.maximum(sizes, 1)[:, None]
    words = hash_words(block, np.append(starts, len(block)), SPACED_WORDS)
    again = np.concatenate([[0], np.cumsum(words.hashes[1:] == words.hashes[:-1], dtype=np.int64)]) if len(words.hashes) else np.zeros(1, np.int64)
    first, last = np.minimum(words.bounds[:-1], len(again) - 1), np.maximum(words.bounds[1:] - 1, 0)
    own[:, -5] = np.maximum(again[last] - again[first], 0) / np.maximum(np.diff(words.bounds), 1)
    own[:, -4] = np.log1p(sizes)
    own[:, -3] = counts[:, 0] / (counts[:, 3] + 1) / 10
    own[:, -2] = counts[:, 1] / np.maximum(counts[:, 0], 1)
    own[:, -1] = counts[:, 6] > 0
    return Lines(own, sizes, np.searchsorted(owner, np.arange(len(edges))))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features, those of the lines before and after it (zeros at a text's ends), and a constant."""
    before, after = np.zeros_like(lines.features), np.zeros_like(lines.features)
    before[1:], after[:-1] = lines.features[:-1], lines.features[1:]
    before[lines.bounds[:-1]] = 0
    after[lines.bounds[1:] - 1] = 0
    return np.hstack([lines.features, before, after, np.ones((len(before), 1))])


@dataclass
class Model:
    """Weights of a line's features for good, and the chain's 2 by 2 weights from label to label (bad, good)."""

    weights: np.ndarray
    chain: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability to be good, and the expected number of each pair of neighbouring labels.

        Forward and backward passes go over all texts of the block at once, a line of each at a time.
        """
        odds = np.clip(((features - self.mean) / self.spread) @ self.weights, -30, 30)
        emit = np.stack([np.exp(-odds / 2), np.exp(odds / 2)], axis=1)
        step, lengths = np.exp(self.chain), np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, active = bounds[:-1][order], np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for t, n in enumerate(active):
            at = starts[:n] + t
            now = emit[at] if t == 0 else (ahead[at - 1] @ step) * emit[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            later = emit[at] * behind[at]
            joint = ahead[at - 1][:, :, None] * step * later[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = later @ step.T
            behind[at - 1] = back / back.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), pairs

    def scores(self, lines: Lines) -> np.ndarray:
        good, _ = self.marginals(with_neighbours(lines), lines.bounds)
        weight = lines.sizes + 1.0
        return np.clip(np.add.reduceat(good * weight, lines.bounds[:-1]) / np.add.reduceat(weight, lines.bounds[:-1]), 0, 1)


def train(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, passes: int = 200, penalty: float = 1e-3) -> Model:
    """Fit a model by gradient steps on the likelihood of line labels; a text's lines have the label of the text."""
    mean, spread = features.mean(axis=0), features.std(axis=0)
    constant = spread < 1e-9
    mean[constant], spread[constant] = 0, 1
    model = Model(np.zeros(features.shape[1]), np.zeros((2, 2)), mean, spread)
    scaled, lengths, n = (features - mean) / spread, np.diff(bounds), len(features)
    truth = np.repeat(labels, lengths)
    seen = np.diag([float((lengths - 1)[labels == y].sum()) for y in (0, 1)])
    values = np.zeros(len(model.weights) + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, passes + 1):
        good, pairs = model.marginals(features, bounds)
        slope = np.concatenate([scaled.T @ (truth - good), (seen - pairs).ravel()]) / n - penalty * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + 0.1 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
        model.weights, model.chain = values[:-4], values[-4:].reshape(2, 2)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 3000, most_lines: int = 1000) -> Model:
    """Learn from at most `most_documents` labelled documents, chosen by a hash of their ids, and the first `most_lines` lines of each.

    Both bound what is learned from; a score always counts the whole text. Of rows that repeat a doc_id the last by text counts.

    docs has doc_id and text, labels has doc_id and quality (1 good, 0 bad; others are ignored). Without labels
    of documents the model gives every text 0.5.
    """
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8_parts(batch.column(1))
            for first, last in row_blocks(offsets):
                lines = read_lines(data, offsets[first : last + 1])
                rows = [x[:most_lines].tobytes() for x in np.split(with_neighbours(lines), lines.bounds[1:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(rows, pa.binary())], names=["quality", "lines"])

    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", F.col("quality").cast("int").alias("quality")).agg(F.max("text").alias("text"))
    found = taught.select("quality", "text").mapInArrow(run, "quality int, lines binary").collect()
    width = 3 * FEATURES + 1
    if not found:
        return Model(np.zeros(width), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    features = [np.frombuffer(row.lines).reshape(-1, width) for row in found]
    return train(np.concatenate(features), np.concatenate([[0], np.cumsum([len(x) for x in features])]), np.array([row.quality for row in found]))


def quality_score(text: Column, model: Model) -> Column:
    """A text's score: 0 to 1, higher for good texts. The whole text counts; null or empty reads as one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        offsets, data = utf8_parts(texts)
        scores = [model.scores(read_lines(data, offsets[first : last + 1])) for first, last in row_blocks(offsets)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)
