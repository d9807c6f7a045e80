"""Smoothed target encoding as a stage of an ML pipeline.

``TargetEncoder`` is refitted wherever its pipeline is, so inside a cross-validation
fold it sees the labels of that fold's training rows only. The fitted table of
values is saved with the pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.encoders import smoothing_weight, target_stats, to_long
from cairn.session import materialize


#: Tables of up to so many values, about 4 MB, are sent to every executor; larger ones are joined by shuffle.
BROADCAST_VALUES = 100_000


class _Columns(HasInputCols, HasOutputCols, HasLabelCol):
    """The encoded columns, all of one type, and the double columns that hold their encodings."""


class TargetEncoder(Estimator, _Columns, DefaultParamsWritable, DefaultParamsReader):
    """Encode each value as ``a * mean + (1 - a) * prior``, with ``a = 1 / (1 + exp(-(n - k) / f))``.

    ``n`` rows with a label have the value, ``mean`` is their average label and
    ``prior`` that of all rows. Rows without a label are not fitted on. A null is a
    value like others, and values not fitted on get the prior.
    """

    k = Param(Params._dummy(), "k", "number of rows at which a value's own mean weighs one half", TypeConverters.toFloat)
    f = Param(Params._dummy(), "f", "how slowly the weight rises around k", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, labelCol="label", k=3.0, f=1.5):
        super().__init__()
        self._setDefault(k=3.0, f=1.5, labelCol="label")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        label, columns = self.getLabelCol(), self.getInputCols()
        prior = dataset.agg(F.avg(label)).first()[0]
        weight = smoothing_weight(F.col("n"), self.getOrDefault("k"), self.getOrDefault("f"))
        mean = weight * F.col("s") / F.col("n") + (1 - weight) * F.lit(prior)
        values = target_stats(to_long(dataset, columns, [label]), label).select("column", "value", mean.alias("encoding"))
        return self._copyValues(TargetEncoderModel(materialize(values), prior))


class TargetEncoderModel(Model, _Columns, MLWritable, MLReadable):
    """The fitted ``(column, value, encoding)`` table and the prior for values it lacks."""

    def __init__(self, values: DataFrame | None = None, prior: float | None = None):
        super().__init__()
        self.values, self.prior = values, prior
        self.small = values is not None and values.count() <= BROADCAST_VALUES

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for i, (column, out) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            key = f"_value_{i}"
            table = self.values.filter(F.col("column") == column).select(F.col("value").alias(key), F.col("encoding").alias(out))
            table = F.broadcast(table) if self.small else table
            dataset = dataset.join(table, dataset[column].eqNullSafe(table[key]), "left").drop(key)
        return dataset.withColumns({out: F.coalesce(out, F.lit(self.prior)) for out in self.getOutputCols()})

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: TargetEncoderModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"prior": self.model.prior})
        self.model.values.write.parquet(f"{path}/values")


class _Reader(MLReader):
    def load(self, path: str) -> TargetEncoderModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = TargetEncoderModel(spark.read.parquet(f"{path}/values"), metadata["prior"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
