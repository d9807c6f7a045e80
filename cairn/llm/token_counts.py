"""How many tokens each section of a document costs when the document is encoded whole.

Encoding sections one by one gives other counts than the model sees. Here every
document is encoded once, and each token goes to the section that holds most of
its characters, the earlier one on a tie. So the counts add up to the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tokens import default_vocabulary, encoder
from cairn.sources.tables import load


def attribute(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them also lie in another section.

    ``borders`` are the ascending starts of the sections, the first 0, and the
    end of the text. Tokens have the characters from start to before end.
    """
    sections = len(borders) - 1
    if sections < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.searchsorted(borders[1:-1], starts, "right")
    last = np.searchsorted(borders[1:-1], np.maximum(ends - 1, starts), "right")
    owner, crossing = first.copy(), first != last
    for i in np.flatnonzero(crossing):
        touched = np.arange(first[i], last[i] + 1)
        share = np.minimum(ends[i], borders[touched + 1]) - np.maximum(starts[i], borders[touched])
        owner[i] = touched[share.argmax()]
    return np.bincount(owner, minlength=sections), np.bincount(owner[crossing], minlength=sections)


def line_borders(text: str) -> np.ndarray:
    """Starts of the lines, each with its line break, and the end of the text."""
    sizes = [len(line) + 1 for line in text.split("\n")]
    sizes[-1] -= 1
    if not sizes[-1]:
        sizes.pop()
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)


def section_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per line of each whole text: its characters from ``start`` to before ``end`` and its tokens.

    ``n_shared`` of its tokens also lie in a neighbouring line. A null or empty
    text has one line without characters or tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            sizes, columns = [], []
            for text in batch.column(1):
                data = text.as_py() or b""
                borders = line_borders(data.decode("utf-8", "replace"))
                if len(borders) > 1:
                    _, starts, ends = encode.spans(data)
                    n, shared = attribute(starts, ends, borders)
                else:
                    borders, n, shared = np.zeros(2, np.int64), *np.zeros((2, 1), np.int64)
                sizes.append(len(n))
                columns.append((np.arange(len(n)), borders[:-1], borders[1:], n, shared))
            ids = np.repeat(np.arange(batch.num_rows), sizes)
            rest = [np.concatenate(c) for c in zip(*columns)] if columns else [np.zeros(0, np.int64)] * 5
            kinds = [pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids)), *(pa.array(c).cast(k) for c, k in zip(rest, kinds))], names=names
            )

    names = ["doc_id", "section", "start", "end", "n_tokens", "n_shared"]
    schema = "doc_id long, section int, start long, end long, n_tokens long, n_shared long"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, schema)


def document_section_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(load(spark, sf_dir, "documents"), vocabulary or default_vocabulary())
