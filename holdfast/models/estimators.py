"""`pyspark.ml` pipeline stages for the library's models.

The stages work with Spark's built-in stages and tuners, and a fitted `PipelineModel` can be saved
and loaded as usual. Each model exposes the underlying library object as `fitted`.
"""

import json
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasRegParam,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.models.boosting import Examples
from holdfast.models.features import Feature, feature_array
from holdfast.models.forest import ForestSettings, SurvivalForest
from holdfast.models.preprocessor import Preprocessor
from holdfast.models.sparse_cox import SparseCox
from holdfast.models.tree_growth import Boosting
from holdfast.models.trees import TreeModel
from holdfast.models.vocabulary import SparseEncoder
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

# Column metadata key for the feature definitions of a dense vector.
_FEATURES = "holdfast.features"


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Learner(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Base estimator that accepts its params as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _as_model[T: "_Fitted"](self, model_cls: type[T], fitted) -> T:
        return self._copyValues(model_cls(fitted))


class _Fitted(Model, MLReadable, MLWritable):
    """Base model that persists the `fitted` object alongside Spark's standard param metadata."""

    kind: ClassVar[type]

    def __init__(self, fitted=None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(Folder(self.sparkSession, path) / "data")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> _Fitted:
        model = super().load(path)
        model.fitted = model.kind.load(Folder(self.sparkSession, path) / "data")
        return model


class _EncoderParams(HasOutputCol):
    numericCols = _param(
        "numericCols", "filled with the median", TypeConverters.toListString
    )
    categoricalCols = _param(
        "categoricalCols",
        "filled with the commonest level",
        TypeConverters.toListString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            numericCols=NUMERIC_COLUMNS,
            categoricalCols=CATEGORICAL_COLUMNS,
            outputCol="features",
        )

    def _columns(self) -> tuple[list[str], list[str]]:
        return self.getOrDefault(self.numericCols), self.getOrDefault(
            self.categoricalCols
        )


class DenseFeatures(_Learner, _EncoderParams):
    """Imputes missing values and one-hot encodes up to a few thousand training levels in total."""

    def _fit(self, dataset: DataFrame) -> "DenseFeaturesModel":
        return self._as_model(
            DenseFeaturesModel, Preprocessor.fit(dataset, *self._columns())
        )


class DenseFeaturesModel(_Fitted, _EncoderParams):
    """Imputes the source columns and adds a dense vector column with feature metadata."""

    kind = Preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.fitted.complete_features
        output_col = self.getOutputCol()
        vector = array_to_vector(feature_array(features))
        encoded_df = self.fitted.fill(dataset).withColumn(output_col, vector)
        return encoded_df.withMetadata(output_col, {_FEATURES: json.dumps(features)})


class SparseFeatures(_Learner, _EncoderParams):
    """Imputes missing values and one-hot encodes all training levels, at any cardinality."""

    def _fit(self, dataset: DataFrame) -> "SparseFeaturesModel":
        return self._as_model(
            SparseFeaturesModel, SparseEncoder.fit(dataset, *self._columns())
        )


class SparseFeaturesModel(_Fitted, _EncoderParams):
    """Imputes the source columns and adds a sparse vector column and `unseen_levels`."""

    kind = SparseEncoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.encode(dataset, self.getOutputCol())


class _SurvivalParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    eventCol = _param(
        "eventCol", "1 if the duration ended in leaving", TypeConverters.toString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="duration", eventCol="churned", predictionCol="risk")

    def _with_outcome(self, dataset: DataFrame) -> DataFrame:
        event = col(self.getOrDefault(self.eventCol)).cast("int")
        return dataset.withColumns(
            {"duration": col(self.getLabelCol()), "churned": event}
        )


class _CoxParams(_SurvivalParams, HasRegParam):
    def __init__(self):
        super().__init__()
        self._setDefault(regParam=0.1)


class CoxRegression(_Learner, _CoxParams):
    """Ridge Cox regression on dense or sparse vectors, with `labelCol` as the duration."""

    def _fit(self, dataset: DataFrame) -> "CoxRegressionModel":
        cox = SparseCox.fit(
            self._with_outcome(dataset), self.getFeaturesCol(), self.getRegParam()
        )
        return self._as_model(CoxRegressionModel, cox)


class CoxRegressionModel(_Fitted, _CoxParams):
    """Adds each row's hazard relative to the training means."""

    kind = SparseCox

    def _transform(self, dataset: DataFrame) -> DataFrame:
        risk = self.fitted.risk(dataset.sparkSession, self.getFeaturesCol())
        return dataset.withColumn(self.getPredictionCol(), risk)


class _TreeParams(HasFeaturesCol):
    settings = _param(
        "settings", "fields of the model's settings that differ from the usual"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(settings={})

    def _features(self, dataset: DataFrame) -> list[Feature]:
        """Read feature definitions from the vector metadata, as trees split on source columns."""
        metadata = dataset.schema[self.getFeaturesCol()].metadata
        if _FEATURES not in metadata:
            raise ValueError(
                f"{self.getFeaturesCol()} must be made by {DenseFeatures.__name__}"
            )
        return [Feature(*feature) for feature in json.loads(metadata[_FEATURES])]


class RandomSurvivalForest(_Learner, _SurvivalParams, _TreeParams):
    """Survival forest configured by `ForestSettings`. Rows are resampled by `customer_id`."""

    def _fit(self, dataset: DataFrame) -> "RandomSurvivalForestModel":
        settings = ForestSettings(**self.getOrDefault(self.settings))
        forest = SurvivalForest.fit(
            self._with_outcome(dataset), self._features(dataset), settings
        )
        return self._as_model(RandomSurvivalForestModel, forest)


class RandomSurvivalForestModel(_Fitted, _SurvivalParams, _TreeParams):
    """Adds each row's risk score. Higher scores indicate earlier churn."""

    kind = SurvivalForest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.fitted.risk())


class BoostedRegression(_Learner, _TreeParams, HasLabelCol, HasPredictionCol):
    """Boosted trees configured by `Boosting`, e.g. for customer value. Rows also require an ID."""

    def _fit(self, dataset: DataFrame) -> "BoostedRegressionModel":
        examples = Examples.of(
            dataset, self._features(dataset), self.getLabelCol(), in_folds=False
        )
        trees = examples.fit(Boosting(**self.getOrDefault(self.settings)))
        return self._as_model(BoostedRegressionModel, trees)


class BoostedRegressionModel(_Fitted, _TreeParams, HasLabelCol, HasPredictionCol):
    """Adds each row's predicted label."""

    kind = TreeModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.fitted.prediction())
