"""Scaler and classifier stages for a ``pyspark.ml.Pipeline``.

Feature columns may be numeric arrays or MLlib vectors. Outputs are arrays.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
    HasThreshold,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, when

from assaynet import defaults
from assaynet.functions.decisions import argmax_decision, threshold_decision
from assaynet.model import Classifier, Run, Scaler, StoppingLimits, TrainingSettings
from assaynet.model.run import TRAIN_PART, VALID_PART
from assaynet.operators import scaling, scoring, training
from assaynet.operators.examples import filter_valid_examples
from assaynet.operators.shards import sharded
from assaynet.sources.model_store import load_model, save_model

_INT = TypeConverters.toInt
_FLOAT = TypeConverters.toFloat


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class RangeScaler(
    Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Min-max scaler that ignores missing values and maps constant features to 0, not 0.5."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        features_df = dataset.select(
            _as_array(dataset, self.getInputCol()).alias("features")
        )
        scaler = scaling.fit_scaler(
            features_df, "features", _infer_vector_width(features_df)
        )
        return self._copyValues(RangeScalerModel(lo=scaler.lo, hi=scaler.hi))


class RangeScalerModel(
    Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Model fitted by :class:`RangeScaler`. Vectors of the wrong length are mapped to null."""

    lo = _param("lo", "lowest reading of each feature", TypeConverters.toListFloat)
    hi = _param("hi", "highest reading of each feature", TypeConverters.toListFloat)

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaler = Scaler(
            np.array(self.getOrDefault("lo")), np.array(self.getOrDefault("hi"))
        )
        output_col = self.getOutputCol()
        unscaled_df = dataset.withColumn(
            output_col, _as_array(dataset, self.getInputCol())
        )
        return unscaled_df.withColumn(
            output_col, scaling.scale_vector(output_col, scaler)
        )


class _ClassifierParams(
    HasFeaturesCol, HasProbabilityCol, HasPredictionCol, HasThreshold
):
    """Params shared by :class:`NetworkClassifier` and :class:`NetworkClassificationModel`."""

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(threshold=defaults.THRESHOLD)


class NetworkClassifier(
    Estimator,
    _ClassifierParams,
    HasLabelCol,
    HasValidationIndicatorCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A class-weighted dense network. Rows with an invalid label or a missing feature are skipped.

    If ``validationIndicatorCol`` is set, the flagged rows are used for early stopping; otherwise
    training runs for all ``epochs``. See :class:`TrainingSettings` and :class:`StoppingLimits`.
    """

    numClasses = _param("numClasses", "number of classes", _INT)
    hiddenLayers = _param(
        "hiddenLayers", "units of each hidden layer", TypeConverters.toListInt
    )
    epochs = _param("epochs", "hard budget of epochs", _INT)
    learningRate = _param("learningRate", "rate per row", _FLOAT)
    classWeight = _param("classWeight", "weight of class 1", _FLOAT)
    batchSize = _param("batchSize", "rows per update", _INT)
    shardRows = _param("shardRows", "rows that one task learns from in sequence", _INT)
    mergeRounds = _param(
        "mergeRounds", "times per epoch that the shards are averaged", _INT
    )
    patience = _param("patience", "epochs allowed without a significant gain", _INT)
    minImprovement = _param(
        "minImprovement", "a gain above this is significant", _FLOAT
    )
    minEpochs = _param(
        "minEpochs", "first epoch at which a good loss stops the run", _INT
    )
    performanceThreshold = _param(
        "performanceThreshold", "a loss below this is good", _FLOAT
    )
    excellenceThreshold = _param(
        "excellenceThreshold", "a loss below this is excellent", _FLOAT
    )
    maxTinyImprovements = _param(
        "maxTinyImprovements", "tiny gains that stop the run", _INT
    )
    absoluteMaxEpochs = _param(
        "absoluteMaxEpochs", "epoch from which any pause stops it", _INT
    )

    def __init__(self, **params) -> None:
        super().__init__()
        settings = asdict(TrainingSettings())
        limits = settings.pop("stopping")
        self._setDefault(numClasses=2)
        self._setDefault(
            **{_to_camel_case(name): v for name, v in (settings | limits).items()}
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkClassificationModel:
        split = lit(TRAIN_PART)
        limits = None
        n_classes = self.getOrDefault("numClasses")
        if self.isDefined(self.validationIndicatorCol):
            split = when(col(self.getValidationIndicatorCol()), VALID_PART).otherwise(
                split
            )
            limits = self._fill(StoppingLimits)
        features = _as_array(dataset, self.getFeaturesCol()).alias("features")
        label = col(self.getLabelCol()).alias("label")
        examples_df = filter_valid_examples(
            dataset.select(label, features, split.alias("part")), n_classes
        )
        run = Run.fresh(
            self._fill(TrainingSettings, stopping=limits),
            _infer_vector_width(examples_df),
            n_classes,
        )
        with sharded(
            examples_df, run.network.inputs, (), col("part"), run.settings
        ) as shards:
            [run] = training.train(shards, [run])
        history_df = training.history_table(dataset.sparkSession, [run])
        return self._copyValues(NetworkClassificationModel(run.model, history_df))

    def _fill(self, settings_cls: type, **overrides):
        """Instantiate ``settings_cls`` from this stage's params and the given ``overrides``."""
        field_names = asdict(settings_cls()).keys() - overrides.keys()
        return settings_cls(
            **overrides,
            **{name: self.getOrDefault(_to_camel_case(name)) for name in field_names},
        )


class NetworkClassificationModel(Model, _ClassifierParams, MLReadable, MLWritable):
    """A trained network. Binary predictions use ``threshold``; multiclass predictions use argmax.

    ``history`` has one row per epoch; it is not saved with the model.
    """

    def __init__(
        self, classifier: Classifier | None = None, history: DataFrame | None = None
    ):
        super().__init__()
        self.classifier = classifier
        self.history = history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability_col = self.getProbabilityCol()
        features = _as_array(dataset, self.getFeaturesCol())
        if self.classifier.network.classes == 2:
            prediction = threshold_decision(
                col(probability_col)[1], self.getThreshold()
            )
        else:
            prediction = argmax_decision(probability_col)
        scored_df = dataset.withColumn(
            probability_col, scoring.probabilities(self.classifier, features)
        )
        return scored_df.withColumn(self.getPredictionCol(), prediction.cast("double"))

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.classifier, f"{path}/model")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkClassificationModel:
        stage = super().load(path)
        stage.classifier = load_model(self.sparkSession, f"{path}/model")
        return stage


def _as_array(dataset: DataFrame, col_name: str) -> Column:
    if isinstance(dataset.schema[col_name].dataType, VectorUDT):
        return vector_to_array(col(col_name))
    return col(col_name).cast("array<double>")


def _infer_vector_width(features_df: DataFrame) -> int:
    row = (
        features_df.select(size("features").alias("width")).filter("width > 0").first()
    )
    if row is None:
        raise ValueError("there are no usable rows to fit on")
    return row["width"]


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(map(str.title, rest))
