"""Image preparation and paired augmentation.

Files are decoded by Spark's ``image`` data source (JVM image readers, one
row per file, pixels in row-major BGR order), so decoding spreads over the
cluster with the files. Resizing, colour conversion and flips are numpy work
inside Arrow batches (``mapInArrow``); each image is handled on its own, so
memory per task is bounded by the batch size times one image.

Augmentation picks one of four operations per image from a hash of (seed,
image id), so the same seed always gives the same operation, on any cluster
layout, and the image and its mask always get the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Augmentation operations, indexed by the seeded draw.
OPERATIONS = ["none", "flip_left_right", "flip_up_down", "rotate_90"]
# Luma weights of the red, green and blue channels (ITU-R BT.601).
LUMA = (0.299, 0.587, 0.114)

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
    ]
)


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Decoded images under ``path``: id (file name without extension), size and bytes."""
    images = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True).load(path)
    # Spark opens about 32 small files in a task, too few for the start of a Python worker to pay off
    tasks = images.rdd.getNumPartitions()
    images = images.coalesce(max(1, tasks // 8, min(tasks, 2 * spark.sparkContext.defaultParallelism)))
    name = F.element_at(F.split(F.col("image.origin"), "/"), -1)
    return images.select(
        F.regexp_replace(name, r"\.[^.]*$", "").alias("image_id"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("data"),
    )


def resize_nearest(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Nearest-neighbour resize of an (h, w, c) array by source-pixel centres."""
    h, w = img.shape[:2]
    rows = np.minimum(((np.arange(height) + 0.5) * h / height).astype(int), h - 1)
    cols = np.minimum(((np.arange(width) + 0.5) * w / width).astype(int), w - 1)
    return img[rows][:, cols]


def keep_rows(images: DataFrame, height: int) -> DataFrame:
    """Only the ``height`` pixel rows of each image that ``resize_nearest`` picks,
    so that the others never leave the JVM."""
    line = F.col("width") * F.col("channels")
    picked = [F.least(F.floor(F.lit(i + 0.5) * F.col("height") / height), F.col("height") - 1).cast("int") for i in range(height)]
    data = F.concat(*[F.substring("data", row * line + 1, line) for row in picked])
    return images.select("image_id", F.lit(height).alias("height"), "width", "channels", data.alias("data"))


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)], names=schema.names)


def _prepare_batches(height: int | None, width: int | None, gray: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for image_id, *shape, data in zip(*batch.columns):
                h, w, c = (n.as_py() for n in shape)
                # only the pixels that stay are converted
                img = resize_nearest(np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(h, w, c), height or h, width or w)
                img = img.astype(np.float32)
                if c >= 3:
                    img = img[..., 2::-1] if c == 3 else img[..., [2, 1, 0]]
                    if gray:
                        img = (img @ np.asarray(LUMA, dtype=np.float32))[..., None]
                img = img / np.float32(255.0)
                out.append((image_id.as_py(), *img.shape, img.reshape(-1)))
            yield _batch(out, PREPARED_SCHEMA)

    return run


def prepare_images_of(images: DataFrame, height: int | None = None, width: int | None = None, gray: bool = False) -> DataFrame:
    """Float pixels in [0, 1], RGB (or one luma channel), resized to (height, width)."""
    images = images.select("image_id", "height", "width", "channels", "data")
    if height:
        images = keep_rows(images, height)
    return images.mapInArrow(_prepare_batches(height, width, gray), PREPARED_SCHEMA)


AUGMENTED_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
        T.StructField("mask", T.ArrayType(T.IntegerType())),
    ]
)


def apply_operation(arr: np.ndarray, operation: str) -> np.ndarray:
    if operation == "flip_left_right":
        return arr[:, ::-1]
    if operation == "flip_up_down":
        return arr[::-1]
    if operation == "rotate_90":
        return np.rot90(arr)
    return arr


def _augment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for image_id, operation, *shape, pixels, mask in zip(*batch.columns):
            h, w, c = (n.as_py() for n in shape)
            img = pixels.values.to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(h, w, c)
            drawn = mask.values.to_numpy(zero_copy_only=False).astype(np.int32, copy=False).reshape(h, w)
            operation = operation.as_py()
            img, drawn = apply_operation(img, operation), apply_operation(drawn, operation)
            out.append((image_id.as_py(), operation, *img.shape, img.reshape(-1), drawn.reshape(-1)))
        yield _batch(out, AUGMENTED_SCHEMA)


def augment_images_of(pairs: DataFrame, seed: int) -> DataFrame:
    """The same seeded flip or rotation applied to each image and its mask.

    ``pairs`` holds image_id, height, width, channels, pixels (row-major,
    channels last) and mask (row-major, one value per pixel).
    """
    choice = F.pmod(F.xxhash64(F.lit(seed), F.col("image_id")), F.lit(len(OPERATIONS)))
    ops = F.array(*[F.lit(o) for o in OPERATIONS])
    operation = F.element_at(ops, (choice + 1).cast("int")).alias("operation")
    tagged = pairs.select("image_id", operation, "height", "width", "channels", "pixels", "mask")
    return tagged.mapInArrow(_augment_batches, AUGMENTED_SCHEMA)


def pixels_to_rows(prepared: DataFrame) -> DataFrame:
    """One row per pixel: id ``<image>_<row>_<col>`` (1-based) and value.

    Channels are averaged; rows and columns come from the row-major position.
    """
    per_pixel = F.transform(
        F.sequence(F.lit(0), F.col("height") * F.col("width") - 1),
        lambda p: F.struct(
            p.alias("p"),
            F.aggregate(
                F.slice(F.col("pixels"), p * F.col("channels") + 1, F.col("channels")), F.lit(0.0), lambda a, x: a + x
            ).alias("s"),
        ),
    )
    exploded = prepared.select("image_id", "width", "channels", F.explode(per_pixel).alias("x"))
    row = F.floor(F.col("x.p") / F.col("width")) + 1
    col = F.pmod(F.col("x.p"), F.col("width")) + 1
    return exploded.select(
        F.concat_ws("_", F.col("image_id"), row.cast("string"), col.cast("string")).alias("id"),
        (F.col("x.s") / F.col("channels")).alias("value"),
    )
