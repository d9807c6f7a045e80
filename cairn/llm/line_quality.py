"""Document quality from its lines: a linear-chain conditional random field labels each line good or bad.

A line is judged by its own features, those of the lines beside it and the labels
next to it. Its probability of being good comes from a forward and a backward
pass; their mean, weighted by the lines' lengths, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import load, table_path

#: At most this many labelled documents train the model, each cut into chains of this many lines.
TRAINING_DOCUMENTS = 8_000
CHAIN = 64
GOOD_FROM = 0.7
_SYMBOLS, _MARKS = b"#*$%&|<>", b"!?"
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
#: Features of a line itself; the same of the lines before and after follow, then a constant.
FEATURES = ["log_words", "letters", "symbols", "marks", "capitals", "digits", "distinct", "repeats", "seen"]
WIDTH = 3 * len(FEATURES) + 1


def lines(data: bytes | None) -> tuple[list[tuple], list[int]]:
    """Features and length in bytes of each line with a word; a text without words is one blank line."""
    rows, sizes, seen = [], [], set()
    for line in (data or b"").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        symbols, marks, capitals, digits = (size - len(line.translate(None, kind)) for kind in (_SYMBOLS, _MARKS, _CAPITALS, _DIGITS))
        repeats = sum(map(eq, words, words[1:]))
        shares = symbols / n, marks / n, capitals / size, digits / size, len(set(words)) / n, repeats / n
        rows.append((np.log(n), size / n, *shares, line in seen))
        sizes.append(size)
        seen.add(line)
    return (rows, sizes) if rows else ([(0.0,) * len(FEATURES)], [1])


def with_neighbours(own: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in the same text (0 where none), and 1."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[ends[:-1]], after[ends - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def passes(score: np.ndarray, links: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains that end at ``ends``.

    ``score`` is each line's log-odds of being good, ``links`` the 2 x 2 weights of
    neighbouring labels. Returns each line's probability of being good and, for each
    line but a chain's last, the probabilities of its and the next line's labels.
    """
    good = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
    own, step = np.stack([1 - good, good], axis=1), np.exp(links)
    size = np.diff(ends, prepend=0)
    order = np.argsort(-size, kind="stable")
    first, size = (ends - size)[order], size[order]
    forward, backward = own.copy(), np.ones_like(own)
    running = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")  # chains with more than so many lines before
    for t in range(1, size[0]):
        at = first[: running[t]] + t
        message = forward[at - 1] @ step * own[at]
        forward[at] = message / message.sum(axis=1, keepdims=True)
    for t in range(size[0] - 1, 0, -1):
        at = first[: running[t]] + t
        message = (own[at] * backward[at]) @ step.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    label = forward * backward
    label /= label.sum(axis=1, keepdims=True)
    left = np.setdiff1d(np.arange(len(score)), ends - 1, assume_unique=True)
    pairs = forward[left][:, :, None] * step * (own[left + 1] * backward[left + 1])[:, None, :]
    return label[:, 1], pairs / pairs.sum(axis=(1, 2), keepdims=True)


@dataclass
class Chains:
    """Weights of a fitted field; features are shifted and scaled first."""

    shift: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray

    def good(self, own: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each line's probability of being good."""
        features = with_neighbours(np.clip((own - self.shift) / self.scale, -6, 6), ends)
        return passes(features @ self.weights, self.links, ends)[0]


def fit(own: np.ndarray, ends: np.ndarray, labels: np.ndarray, *, steps: int = 120, rate: float = 0.15, ridge: float = 1e-3) -> Chains:
    """Maximum likelihood of the lines' labels by gradient steps with a rate per weight."""
    if not len(ends):
        return Chains(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(WIDTH), np.zeros((2, 2)))
    shift, scale = own.mean(axis=0), own.std(axis=0) + 1e-3
    features = with_neighbours(np.clip((own - shift) / scale, -6, 6), ends)
    left = np.setdiff1d(np.arange(len(own)), ends - 1, assume_unique=True)
    seen = np.bincount(2 * labels[left] + labels[left + 1], minlength=4)
    weights, mean, square = np.zeros(WIDTH + 4), np.zeros(WIDTH + 4), np.zeros(WIDTH + 4)
    for t in range(1, steps + 1):
        good, pairs = passes(features @ weights[:WIDTH], weights[WIDTH:].reshape(2, 2), ends)
        slope = np.append((labels - good) @ features, seen - pairs.sum(axis=0).ravel()) / len(own) - ridge * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return Chains(shift, scale, weights[:WIDTH], weights[WIDTH:].reshape(2, 2))


def _features(texts: pa.Array) -> pa.Array:
    return pa.array([np.array(lines(t.as_py())[0]).tobytes() for t in texts], pa.binary())


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Chains:
    """Fit on up to ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality, 1 for good; every line takes its document's
    label, and a document with both counts as bad. Without labelled documents
    every line is as likely good as bad.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    sample = known.withColumn("_order", F.xxhash64("doc_id")).orderBy("_order", "doc_id").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("_text"))
    found = texts.join(F.broadcast(sample), "doc_id").select("_order", F.arrow_udf(_features, "binary")("_text").alias("_lines"), "_good")
    rows = [(np.frombuffer(r["_lines"]).reshape(-1, len(FEATURES)), r["_good"]) for r in sorted(found.collect())]
    parts = [(own[at : at + CHAIN], good) for own, good in rows for at in range(0, len(own), CHAIN)]
    sizes = np.array([len(own) for own, _ in parts], np.int64)
    own = np.concatenate([np.zeros((0, len(FEATURES))), *(own for own, _ in parts)])
    return fit(own, np.cumsum(sizes), np.repeat(np.array([good for _, good in parts], np.int64), sizes))


def quality(text: Column, model: Chains) -> Column:
    """A struct of the text's ``score`` from 0 to 1 and, for each line with a word, how likely it is ``good``.

    Null, empty and blank texts count as one blank line.
    """

    @F.arrow_udf("score double, good array<double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [lines(t.as_py()) for t in texts]
            ends = np.cumsum([len(sizes) for _, sizes in found], dtype=np.int64)
            good = model.good(np.array([row for rows, _ in found for row in rows], float), ends) if found else np.zeros(0)
            weight = np.array([size for _, sizes in found for size in sizes], float)
            total = [np.add.reduceat(x, np.append(0, ends[:-1])) if found else x for x in (good * weight, weight)]
            offsets = pa.array(np.append(0, ends), pa.int32())
            parts = [pa.array(np.clip(total[0] / total[1], 0, 1)), pa.ListArray.from_arrays(offsets, pa.array(good))]
            yield pa.StructArray.from_arrays(parts, names=["score", "good"])

    return judge.asNondeterministic()(text.cast("binary"))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of the id, that no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and prediction for every document, trained without the held-out quarter."""
    docs = load(spark, sf_dir, "documents")
    model = train(docs, spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(docs.text, model)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
