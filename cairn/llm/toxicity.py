"""Toxicity: logistic regression on hashed word n-grams, learned by FTRL-proximal.

Features are the distinct single words, pairs of neighbours and pairs with one
word between them, each hashed to one of 2^20 places. Every weight has its own
learning rate, and the L1 penalty leaves all but a few thousand at zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import mix, word_hashes
from cairn.sources.tables import load, table_path

PLACES = 1 << 20
#: At most this many labelled documents train the model.
TRAINING_DOCUMENTS = 8_000
TOXIC_FROM = 0.5
#: Punctuation parts words, so that a word scores alike before a comma.
_LETTERS = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def grams(data: bytes | None) -> np.ndarray:
    """Distinct feature places of one whole text; none for null or empty."""
    words = word_hashes((data or b"").translate(_LETTERS))
    three = np.uint64(3)
    pairs = [mix(words[: max(len(words) - gap, 0)] * three + words[gap:] + np.uint64(gap)) for gap in (1, 2)]
    return np.unique((np.concatenate([words, *pairs]) % np.uint64(PLACES)).astype("<u4"))


@dataclass
class Weights:
    """The places with a weight other than zero, and the weight of every text."""

    places: np.ndarray
    values: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        out = np.zeros(PLACES)
        out[self.places] = self.values
        return out


def fit(
    rows: list[tuple[np.ndarray, int]],
    *,
    rate: float = 2.0,
    smooth: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.0,
    passes: int = 3,
) -> Weights:
    """FTRL-proximal over the rows in the given order; the bias has no penalty."""
    z, n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)
    penalty = np.full(PLACES + 1, l1)
    penalty[PLACES] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        over = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * over / ((smooth + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for places, label in rows:
            at = np.append(places, PLACES)
            w = weights(at)
            slope = 1 / (1 + np.exp(-w.sum())) - label
            more = n[at] + slope * slope
            z[at] += slope - (np.sqrt(more) - np.sqrt(n[at])) / rate * w
            n[at] = more
    w = weights(np.arange(PLACES + 1))
    used = np.flatnonzero(w[:PLACES])
    return Weights(used, w[used], float(w[PLACES]))


def _grams(texts: pa.Array) -> pa.Array:
    return pa.array([grams(t.as_py()).tobytes() for t in texts], pa.binary())


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Weights:
    """Fit on up to ``most`` labelled documents, chosen and ordered by a hash of their ids.

    ``labels`` has doc_id and toxic, 1 for toxic; a document with both labels
    counts as toxic. Without labelled documents every score is one half.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    sample = known.withColumn("_order", F.xxhash64("doc_id")).orderBy("_order", "doc_id").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("_text"))
    features = F.arrow_udf(_grams, "binary")("_text").alias("_grams")
    found = texts.join(F.broadcast(sample), "doc_id").select("_order", "doc_id", features, "_toxic")
    rows = sorted(found.collect(), key=lambda r: r[:3])
    return fit([(np.frombuffer(r["_grams"], "<u4"), r["_toxic"]) for r in rows])


def toxicity(text: Column, model: Weights) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; null and empty texts get the bias alone."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.table()
        for texts in batches:
            total = np.array([table[grams(t.as_py())].sum() for t in texts], float) + model.bias
            yield pa.array(1 / (1 + np.exp(-total)))

    return score.asNondeterministic()(text.cast("binary"))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, that no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out())


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and prediction for every document, trained without the held-out fifth."""
    docs = load(spark, sf_dir, "documents")
    model = train(docs, labelled(spark, sf_dir))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(docs.text, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
