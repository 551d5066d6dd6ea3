"""``pyspark.ml`` stages so scaler and model fit and predict as one unit."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators import linear
from regstack.operators.prep import all_finite, scaler_stats


class _Cols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns",
                      typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "output columns",
                       typeConverter=TypeConverters.toListString)


class StandardScalerZModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population deviations", typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        kw = {k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols,
                                    means=means, stds=stds).items() if v is not None}
        self._set(**kw)

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, outs = self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols)
        ms, ss = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        return df.withColumns({
            o: (F.col(i) - F.lit(m)) / F.lit(s) for i, o, m, s in zip(ins, outs, ms, ss)
        })


class StandardScalerZ(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Z-score with mean and population deviation (zero deviation -> 1).

    MLlib's ``StandardScaler`` divides by the sample deviation; this stage
    uses the population form, from one aggregation.
    """

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        kw = {k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items()
              if v is not None}
        self._set(**kw)

    def _fit(self, df: DataFrame) -> StandardScalerZModel:
        ins = self.getOrDefault(self.inputCols)
        st = scaler_stats(df, ins)
        return StandardScalerZModel(ins, self.getOrDefault(self.outputCols),
                                    [st[c][0] for c in ins], [st[c][1] for c in ins])


class MomentLinearRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares / ridge from one moment aggregation, as an Estimator."""

    featureCols = Param(Params._dummy(), "featureCols", "features", typeConverter=TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output", typeConverter=TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "L2 penalty", typeConverter=TypeConverters.toFloat)

    def __init__(self, featureCols=None, labelCol="label", predictionCol="prediction", alpha=0.0):
        super().__init__()
        kw = dict(labelCol=labelCol, predictionCol=predictionCol, alpha=float(alpha))
        if featureCols is not None:
            kw["featureCols"] = list(featureCols)
        self._set(**kw)

    def _fit(self, df: DataFrame):
        feats = self.getOrDefault(self.featureCols)
        m = linear.moments(df, feats, self.getOrDefault(self.labelCol))
        w, b = linear.solve_ridge(m, self.getOrDefault(self.alpha), True)
        return linear.LinearTermsModel(feats, w, b, self.getOrDefault(self.predictionCol))


__all__ = ["StandardScalerZ", "StandardScalerZModel", "MomentLinearRegression", "all_finite"]
