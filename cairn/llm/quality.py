"""Document quality: fixed rules on repetition and length, then boosted trees on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.trees import Trees, fit
from cairn.llm.words import runs
from cairn.sources.tables import load, table_path

#: At most this many labelled documents train the model.
TRAINING_DOCUMENTS = 20_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
_SYMBOLS = b"#*$%&|<>"
_SPACES = " \t\n\r\x0b\x0c"
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: How the score may follow each feature: symbols, capitals and repetition can only lower it.
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_lines_per_word": -1,
    "repeat_share": -1,
    "capitals_per_char": -1,
    "digits_per_char": 0,
    "distinct_share": 0,
}
_STATISTICS = ", ".join([*(f"{c} long" for c in _COUNTS), *(f"{f} double" for f in FEATURES)])


def statistics(data: bytes | None) -> tuple:
    """The five counts and the model's features of one whole text; all 0 without words."""
    data = data or b""
    text, words = data.decode("utf-8", "replace"), data.split()
    n = len(words)
    if not n:
        return 0, 0, sum(map(data.count, _SYMBOLS)), 0, 0, *[0.0] * len(FEATURES)
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(data.count, _SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    repeated_lines = len(lines) - len(set(lines))
    windows = runs(np.fromiter(map(hash, words), np.int64, n).view(np.uint64), 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = 0
    if len(twice):
        covered, found = np.zeros(n, bool), np.isin(windows, twice)
        for k in range(3):
            covered[k : k + len(found)] |= found
        repeated = int(covered.sum())
    capitals, digits = (len(data) - len(data.translate(None, kind)) for kind in (_CAPITALS, _DIGITS))
    ratios = symbols / n, repeated_lines / n, repeated / n, capitals / chars, digits / chars, len(set(words)) / n
    return n, chars, symbols, repeated_lines, repeated, float(np.log(n)), chars / n, *ratios


def _statistics(texts: pa.Array) -> pa.Array:
    columns = zip(*[statistics(t.as_py()) for t in texts]) if len(texts) else [[]] * (len(_COUNTS) + len(FEATURES))
    kinds = [pa.int64()] * len(_COUNTS) + [pa.float64()] * len(FEATURES)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*_COUNTS, *FEATURES])


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Trees:
    """Fit on up to ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality, 1 for good; a document with both labels
    counts as bad. Without labelled documents every score is one half.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("_text"))
    measure = F.arrow_udf(_statistics, _STATISTICS)
    found = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "_good", measure("_text").alias("s"))
    rows = sorted(found.select("doc_id", "_good", *[f"s.{f}" for f in FEATURES]).collect())
    table = np.array([r[1:] for r in rows], float).reshape(len(rows), 1 + len(FEATURES))
    return fit(table[:, 1:], table[:, 0], list(FEATURES.values()))


def verdict(text: Column, model: Trees) -> Column:
    """A struct with the counts, ``base_failed``, ``score`` and ``kept``.

    Texts under 50 words, null and empty ones included, or with more than half of
    their words in repeated windows of three fail the fixed rules; the trees
    decide on the rest.
    """
    schema = ", ".join([*(f"{c} long" for c in _COUNTS), "base_failed boolean, score double, kept boolean"])

    @F.arrow_udf(schema)
    def judge(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py()) for t in texts]).reshape(len(texts), len(_COUNTS) + len(FEATURES))
        counts = rows[:, : len(_COUNTS)].astype(np.int64)
        n, repeated = counts[:, 0], counts[:, 4]
        failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
        score = model.score(rows[:, len(_COUNTS) :])
        columns = [*counts.T, failed, score, ~failed & (score >= KEEP_FROM)]
        return pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(c)) for c in columns], names=[*_COUNTS, "base_failed", "score", "kept"]
        )

    # Not repeatable for the optimizer: otherwise a filter on the verdict would run it twice.
    return judge.asNondeterministic()(text.cast("binary"))


def labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "labels"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = load(spark, sf_dir, "documents")
    model = train(docs, labelled(spark, sf_dir))
    return docs.select("doc_id", verdict(docs.text, model).alias("v")).select("doc_id", "v.*")
