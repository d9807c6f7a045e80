"""Raw-file ingest: event CSV exports, multi-line JSON embeddings, Latin-1 TSV
posts, folder trees of binary files and zip archives.

All readers declare their schema (no inference pass over the input) and read
through Spark's file sources, so input files are split across tasks and only
the requested columns are materialised.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.windows import row_positions
from cairn.session import materialize
from cairn.sources.tables import SCHEMAS

CORRUPT = "_corrupt_record"
# ISO-8601 with an optional fraction and a zone designator such as 'Z'
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"
EVENT_TABLE_SOURCE = "source_file"


def _csv_fields(raw: F.Column, n: int) -> F.Column:
    """The raw line split into at most ``n + 1`` text fields, honouring quotes."""
    text_schema = ", ".join(f"f{i} STRING" for i in range(n + 1))
    return F.from_csv(raw, text_schema, {"header": "false", "escape": '"', "mode": "PERMISSIVE"})


def _malformed_reason(raw: F.Column, schema: T.StructType, timestamp_format: str) -> F.Column:
    """Name the first problem of a malformed CSV line."""
    n = len(schema.fields)
    fields = _csv_fields(raw, n)
    reason = F.when(fields.getField(f"f{n}").isNotNull(), F.lit("too many fields"))
    reason = reason.when(fields.getField(f"f{n - 1}").isNull(), F.lit("too few fields"))
    for i, field in enumerate(schema.fields):
        text = fields.getField(f"f{i}")
        if isinstance(field.dataType, T.TimestampType):
            parsed = F.try_to_timestamp(text, F.lit(timestamp_format))
        elif isinstance(field.dataType, T.StringType):
            continue
        else:
            parsed = text.try_cast(field.dataType)
        reason = reason.when(text.isNotNull() & parsed.isNull(), F.lit(f"bad {field.name}"))
    return reason.otherwise(F.lit("unparsable line"))


def read_event_csv(spark: SparkSession, input_path: str | list[str]) -> DataFrame:
    """Typed event rows plus the raw text of malformed lines, with their file.

    ``input_path`` is a folder, a glob or a list of them."""
    schema = T.StructType([*SCHEMAS["game_events"].fields, T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("escape", '"')
        .option("multiLine", False)
        .csv(input_path)
        .withColumn(EVENT_TABLE_SOURCE, F.col("_metadata.file_path"))
    )


def ingest_event_csv(
    spark: SparkSession, input_path: str | list[str], table_path: str, quarantine_path: str
) -> DataFrame:
    """Append event CSV exports to the event table; malformed lines go to quarantine.

    The table is partitioned by source file and written with dynamic partition
    overwrite: rerunning on files already ingested rewrites exactly their
    partitions with the same rows, and new files add new partitions, so the
    job is an idempotent append. The parsed input is checkpointed once so the
    table and the quarantine come from one read of the files.
    """
    parsed = materialize(read_event_csv(spark, input_path))
    columns = [f.name for f in SCHEMAS["game_events"].fields]
    good = parsed.filter(F.col(CORRUPT).isNull()).select(*columns, EVENT_TABLE_SOURCE)
    bad = parsed.filter(F.col(CORRUPT).isNotNull()).select(
        F.col(EVENT_TABLE_SOURCE).alias("file"),
        F.col(CORRUPT).alias("line"),
        _malformed_reason(F.col(CORRUPT), SCHEMAS["game_events"], ISO_TIMESTAMP).alias("reason"),
    )
    (
        good.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EVENT_TABLE_SOURCE)
        .parquet(table_path)
    )
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(quarantine_path)
    return read_event_table(spark, table_path)


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    columns = [f.name for f in SCHEMAS["game_events"].fields]
    return spark.read.parquet(table_path).select(*columns)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path)


def read_numbered_csv(spark: SparkSession, input_path: str, schema: T.StructType | str) -> DataFrame:
    """Lines of CSV files without a header, with their number from 1 as ``line``.

    Files count in the order of their names. Columns are named and typed by
    ``schema``; a line that does not fit it is an error.
    """
    lines = spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(input_path)
    columns = [F.col(c) for c in lines.columns]
    placed = lines.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = row_positions(materialize(placed), [], ["_file", "_block", "_row"], "line")
    return numbered.select((F.col("line") + 1).alias("line"), *columns)


def read_embedding_json(spark: SparkSession, input_path: str) -> DataFrame:
    """Multi-line JSON (a top-level array of records) with nested float arrays.

    Each file is parsed whole by one task, so inputs should be many moderate
    files rather than one huge array; missing fields read as nulls.
    """
    return spark.read.schema(SCHEMAS["embeddings"]).option("multiLine", True).option("mode", "PERMISSIVE").json(input_path)


def read_post_tsv(spark: SparkSession, input_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Tab-separated posts with quoting off and Latin-1 decoding.

    Quote characters are data, not delimiters: a post may contain ``"`` freely.
    """
    return (
        spark.read.schema(schema or SCHEMAS["tweets"])
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("encoding", "ISO-8859-1")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(input_path)
    )


def read_labelled_files(
    spark: SparkSession,
    root: str,
    min_bytes: int = 0,
    max_bytes: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Every file under ``root`` as a row: path, folder label, size and bytes.

    The size filter is on the binary source's ``length`` column, which the
    source evaluates from file listings, so files outside the range are never
    opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    keep = F.col("length") >= min_bytes
    if max_bytes is not None:
        keep = keep & (F.col("length") <= max_bytes)
    return files.filter(keep).select(
        "path",
        F.element_at(F.split(F.col("path"), "/"), -2).alias("label"),
        "length",
        "modificationTime",
        "content",
    )


ARCHIVE_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


#: Bytes of members that are handed on at once; only a single larger member exceeds them.
MEMBER_BYTES = 8 << 20


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ARCHIVE_MEMBER_SCHEMA.names
    types = [pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for path, blob in zip(*batch.columns):
            rows, held = [], 0
            with zipfile.ZipFile(pa.BufferReader(blob.as_buffer())) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    if rows and held + info.file_size > MEMBER_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                    rows.append((path.as_py(), info.filename, info.file_size, archive.read(info)))
                    held += info.file_size
            if rows:
                yield batch_of(rows)


def read_archive_members(spark: SparkSession, root: str, glob: str = "*.zip") -> DataFrame:
    """One row per file inside each zip archive under ``root``.

    Archives are listed by the binary file source and opened inside tasks, so
    archives spread over the cluster and none passes through the driver; lower
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` when archives are large.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "content")
    )
    return archives.mapInArrow(_members, ARCHIVE_MEMBER_SCHEMA)
