"""Boxes from the raw grid output of an object detector.

A detector divides an image into grids of cells and gives, per cell and anchor
shape, the box and the scores as numbers without bounds. One row of the raw
table is one such prediction: ``image_id, grid, row, column, anchor_width,
anchor_height, tx, ty, tw, th, objectness`` and ``classes``, one number per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.runs import IMAGE_HEIGHT, IMAGE_WIDTH

#: Side in pixels of the square that images are scaled to for the detector; anchors are measured in it.
INPUT_SIDE = 416
LEAST_SCORE = 0.6
#: A box that shares this much of its union with a better one is dropped.
MOST_OVERLAP = 0.5
CORNERS = ["x1", "y1", "x2", "y2"]


def sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def decode_boxes(raw: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """One row ``image_id, class_id, x1, y1, x2, y2, score`` per prediction and class above the least score.

    Classes count from 1. Corners are rounded to the nearest pixel. Predictions
    with a null in a number that is needed are left out.
    """

    def ends(cell: str, offset: str, anchor: str, size: str, pixels: int) -> list[Column]:
        centre = (F.col(cell) + sigmoid(F.col(offset))) / F.col("grid")
        half = F.col(anchor) * F.exp(size) / INPUT_SIDE / 2
        return [F.round((centre + side * half) * pixels).cast("int") for side in (-1, 1)]

    x1, x2 = ends("column", "tx", "anchor_width", "tw", IMAGE_WIDTH)
    y1, y2 = ends("row", "ty", "anchor_height", "th", IMAGE_HEIGHT)
    scored = raw.select("*", F.posexplode("classes").alias("place", "class"))
    scored = scored.withColumn("score", sigmoid(F.col("objectness")) * sigmoid(F.col("class"))).filter(F.col("score") > least_score)
    corners = [c.alias(name) for name, c in zip(CORNERS, (x1, y1, x2, y2))]
    return scored.select("image_id", (F.col("place") + 1).alias("class_id"), *corners, "score").dropna(subset=CORNERS)


def suppress_overlaps(boxes: DataFrame, most_overlap: float = MOST_OVERLAP) -> DataFrame:
    """Per image and class, the boxes that do not overlap a better kept one too much.

    The better box has the higher score; between equal scores, up to rounding,
    the smaller x1, y1 and x2 decide. Equal rows are folded first, so a group
    holds the different boxes of one class on one image.
    """
    order = [(-F.round("score", 13)).alias("rank"), *CORNERS, "score"]
    groups = boxes.distinct().groupBy("image_id", "class_id").agg(F.sort_array(F.collect_list(F.struct(*order))).alias("boxes"))

    def area(b: Column) -> Column:
        return (b["x2"] - b["x1"]).cast("long") * (b["y2"] - b["y1"])

    def overlap(a: Column, b: Column) -> Column:
        width = F.greatest(F.least(a["x2"], b["x2"]) - F.greatest(a["x1"], b["x1"]), F.lit(0))
        height = F.greatest(F.least(a["y2"], b["y2"]) - F.greatest(a["y1"], b["y1"]), F.lit(0))
        common = width.cast("long") * height
        return common >= most_overlap * (area(a) + area(b) - common)

    def add(kept: Column, box: Column) -> Column:
        return F.when(F.exists(kept, lambda better: overlap(better, box)), kept).otherwise(F.concat(kept, F.array(box)))

    none = F.filter("boxes", lambda _: F.lit(False))
    kept = groups.select("image_id", "class_id", F.explode(F.aggregate("boxes", none, add)).alias("b"))
    return kept.select("image_id", "class_id", *[f"b.{c}" for c in CORNERS], "b.score")


def detect_objects_of(raw: DataFrame) -> DataFrame:
    """Final detections of a raw table: decoded, weak ones dropped, overlapping ones reduced to the best."""
    return suppress_overlaps(decode_boxes(raw))
