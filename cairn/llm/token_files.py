"""Token-id files: every id in the fewest bits the vocabulary needs.

A file is Parquet with one row per block of whole documents, in ascending order
of id. A block holds the documents' ids back to back, ``width`` bits each, least
significant bit first, so numpy unpacks it in one go and id ``i`` starts at bit
``i * width``. ``part`` and ``first`` say where the block lies in the corpus:
after all ids of earlier parts and ``first`` ids of its own part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.tokens import default_vocabulary, encoder
from cairn.session import output_root
from cairn.sources.tables import load

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 17
END_ID = 2
_BLOCKS = "part int, first long, width int, doc_ids array<bigint>, n_ids array<bigint>, ids binary"
_BLOCK_TYPE = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_ids", pa.list_(pa.int64())),
        ("ids", pa.binary()),
    ]
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Unsigned ids in ``width`` bits each, least significant bit first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, : width // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from the ``start``-th on; reads only the bytes that hold them."""
    first = start * width
    raw = np.frombuffer(data, np.uint8)[first // 8 : -(-(first + count * width) // 8)]
    out = np.zeros((count, 4), np.uint8)
    if width % 8 == 0:
        out[:, : width // 8] = raw.reshape(count, width // 8)
    elif count:
        bits = np.unpackbits(raw, bitorder="little")[first % 8 :][: count * width].reshape(count, width)
        packed = np.packbits(bits, axis=1, bitorder="little")
        out[:, : packed.shape[1]] = packed
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode each whole ``text``, close it with ``end_id`` and write the blocks to a new folder.

    A null text has the end id alone. The texts are range-partitioned before
    they are encoded, so no text is encoded twice. Rows with equal ids keep
    an order by their texts' checksum.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.crc32("text").alias("_crc"))
    ordered = texts.repartitionByRange("doc_id", "_crc").sortWithinPartitions("doc_id", "_crc").drop("_crc")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = encoder(vocabulary), TaskContext.get().partitionId(), 0
        width = max(int(max(encode.vocabulary_size - 1, end_id)).bit_length(), 1)
        names: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            row = [part], [first], [width], [names], [[len(x) for x in held]], [pack(np.concatenate(held), width)]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, _BLOCK_TYPE.types)], schema=_BLOCK_TYPE)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                names.append(doc_id)
                held.append(np.append(encode.encode(text.as_py()), np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    first, size, names, held = first + size, 0, [], []
        if held:
            yield block()

    ordered.mapInArrow(blocks, _BLOCKS).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: its first id's place in the corpus, its ids' number and checksum."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    sizes = F.aggregate("n_ids", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(sizes).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per write task, so both the window and the broadcast stay small.
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                n = np.asarray(row["n_ids"], np.int64)
                ends = np.cumsum(n)
                ids = memoryview(unpack(row["ids"], row["width"], int(n.sum()))).cast("B")
                sums = [crc32(ids[4 * (end - k) : 4 * end]) for k, end in zip(n, ends)]
                starts = ends - n + row["before"] + row["first"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (row["doc_ids"], starts, n, sums)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    joined = blocks.join(F.broadcast(offsets), "part")
    return joined.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token ids, then read where each one lies and its checksum."""
    path = f"{output_root(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(load(spark, sf_dir, "documents"), path, vocabulary or default_vocabulary())
    return read_documents(spark, path)
