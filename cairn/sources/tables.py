"""Declared schemas and a loader for the domain tables.

Every table is one Parquet file ``<root>/<name>.parquet``. Reading with a
declared schema keeps types stable across files and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORICAL_ACCESS_COLUMNS = [
    "resource",
    "mgr_id",
    "role_rollup_1",
    "role_rollup_2",
    "role_deptname",
    "role_title",
    "role_family_desc",
    "role_family",
    "role_code",
]

SCHEMAS: dict[str, T.StructType] = {
    "game_events": _schema(
        ("event_id", _S),
        ("game_session", _S),
        ("timestamp", _TS),
        ("event_data", _S),
        ("installation_id", _S),
        ("event_count", _I),
        ("event_code", _I),
        ("game_time", _L),
        ("title", _S),
        ("type", _S),
        ("world", _S),
    ),
    "store_info": _schema(
        ("air_store_id", _S),
        ("air_genre_name", _S),
        ("air_area_name", _S),
        ("latitude", _D),
        ("longitude", _D),
    ),
    "store_visits": _schema(("air_store_id", _S), ("visit_date", _DT), ("visitors", _I)),
    "reservations": _schema(
        ("air_store_id", _S),
        ("visit_datetime", _TS),
        ("reserve_datetime", _TS),
        ("reserve_visitors", _I),
    ),
    "date_info": _schema(("calendar_date", _DT), ("day_of_week", _S), ("holiday_flg", _I)),
    "basket_scans": _schema(
        ("trip_type", _I),
        ("visit_number", _L),
        ("weekday", _S),
        ("upc", _S),
        ("scan_count", _I),
        ("department_description", _S),
        ("fineline_number", _I),
    ),
    "access_requests": _schema(("id", _L), ("action", _I), *[(c, _L) for c in CATEGORICAL_ACCESS_COLUMNS]),
    "taxi_trips": _schema(
        ("key", _S),
        ("fare_amount", _D),
        ("pickup_datetime", _TS),
        ("pickup_longitude", _D),
        ("pickup_latitude", _D),
        ("dropoff_longitude", _D),
        ("dropoff_latitude", _D),
        ("passenger_count", _I),
    ),
    "tweets": _schema(("text_id", _S), ("text", _S), ("selected_text", _S), ("sentiment", _S)),
    "question_pairs": _schema(
        ("id", _L),
        ("qid1", _L),
        ("qid2", _L),
        ("question1", _S),
        ("question2", _S),
        ("is_duplicate", _I),
    ),
    "mask_runs": _schema(("image_id", _S), ("class_id", _I), ("encoded_pixels", _S)),
    "family_choices": _schema(
        ("family_id", _I),
        *[(f"choice_{i}", _I) for i in range(10)],
        ("n_people", _I),
        ("assigned_day", _I),
    ),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
    "benchmark": _schema(("item_id", _L), ("text", _S)),
    "documents": _schema(
        ("doc_id", _L),
        ("text", _S),
        ("lang", _S),
        ("source", _S),
        ("n_chars", _L),
    ),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one domain table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet stream with a declared schema over a folder of files or one file.

    A folder is watched for new files; a single file is addressed by a one-item
    glob, because the file source needs a folder or a pattern.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{leaf}}}"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one domain table as a stream with its declared schema."""
    return stream(spark, table_path(root, name), SCHEMAS[name], max_files)
