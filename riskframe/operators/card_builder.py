"""The whole way from training rows to a points scorecard, for any table.

``CardBuilder`` runs the steps one after the other and keeps only model-sized
results (bins, feature lists, coefficients). ``ScorecardEstimator`` offers the
same as a Spark ML estimator, so a scorecard can stand in a pipeline and be
saved with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import binning, logistic, metrics, scorecard
from riskframe.operators.selection import corr_filter, corr_matrix, filter_variables


@dataclass
class CardParams:
    """Settings of the scorecard chain."""

    min_share: float = 0.05
    min_bins: int = 3
    min_iv: float = 0.02
    deny: list[str] = field(default_factory=list)
    allow: list[str] = field(default_factory=list)
    max_corr: float = 0.7
    alpha: float = 0.1
    scale: scorecard.ScoreScale = field(default_factory=scorecard.ScoreScale)


class CardBuilder:
    """Bins, screening, selection, regression and points on training rows; each step runs once.

    ``train`` has the numeric ``features`` without nulls and a ``label``, 1 for bad.
    """

    def __init__(self, train: DataFrame, features: list[str], label: str, params: CardParams | None = None):
        self.spark = train.sparkSession
        self.train = train
        self.features = features
        self.label = label
        self.params = params or CardParams()

    # --- binning ----------------------------------------------------------
    @cached_property
    def values(self) -> DataFrame:
        """Training counts per (variable, distinct value)."""
        long = binning.long_features(self.train, [self.label], self.features)
        # One row per feature and distinct value: reused by every binning step.
        return binning.value_table(long, self.label).cache()

    @cached_property
    def start_bins(self) -> DataFrame:
        return binning.start_bins(self.values)

    @cached_property
    def start_bins_pd(self) -> pd.DataFrame:
        return self.start_bins.toPandas()

    def merged(self, allow_u: bool, min_share: float | None) -> DataFrame:
        start = self.spark.createDataFrame(self.start_bins_pd, self.start_bins.schema)
        return binning.merge_bins(start, allow_u=allow_u, min_share=min_share)

    @cached_property
    def final_bins_pd(self) -> pd.DataFrame:
        """Bins of every feature: U shapes allowed, every bin >= min_share of rows."""
        return self.merged(True, self.params.min_share).toPandas()

    @cached_property
    def final_bins(self) -> DataFrame:
        return self.spark.createDataFrame(self.final_bins_pd, binning.FINAL_BIN_SCHEMA)

    @cached_property
    def screen_pd(self) -> pd.DataFrame:
        return binning.screen(self.final_bins, self.params.min_bins, self.params.min_iv).toPandas()

    @cached_property
    def kept(self) -> list[str]:
        return list(self.screen_pd.sort_values("rank")["variable"])

    @cached_property
    def kept_bins_pd(self) -> pd.DataFrame:
        return self.final_bins_pd[self.final_bins_pd["variable"].isin(self.kept)]

    def woe_frame(self, df: DataFrame, ids: list[str]) -> DataFrame:
        """``ids`` plus one WOE column per kept feature (-999 where no bin matches)."""
        cols = scorecard.woe_columns(self.kept_bins_pd, self.kept)
        return df.select(*ids, *[cols[f].alias(f) for f in self.kept])

    # --- selection and fit --------------------------------------------------
    @cached_property
    def filtered(self) -> list[str]:
        return filter_variables(self.kept, self.params.deny, self.params.allow)

    @cached_property
    def train_woe(self) -> DataFrame:
        return self.woe_frame(self.train, [self.label])

    @cached_property
    def corr_pd(self) -> pd.DataFrame:
        return corr_matrix(self.train_woe, self.filtered).toPandas()

    @cached_property
    def corr_visit(self) -> list[tuple[str, bool]]:
        iv = dict(zip(self.screen_pd["variable"], self.screen_pd["iv"]))
        order = sorted(self.filtered, key=lambda v: (-iv[v], v))
        return corr_filter(order, self.corr_pd, self.params.max_corr)

    @cached_property
    def corr_kept(self) -> list[str]:
        return [v for v, keep in self.corr_visit if keep]

    @cached_property
    def patterns(self) -> logistic.PatternTable:
        """Weighted (WOE pattern, label) table of the training rows."""
        df = logistic.weighted_patterns(self.train_woe, self.corr_kept, self.label).cache()
        return logistic.PatternTable(df, self.corr_kept, self.label)

    @cached_property
    def full_fit(self) -> logistic.LogitFit:
        return self.patterns.fit(self.corr_kept)

    @cached_property
    def selected(self) -> list[str]:
        return logistic.stepwise_select(self.patterns, self.corr_kept, self.params.alpha)

    @cached_property
    def model(self) -> logistic.LogitFit:
        return self.patterns.fit(self.selected)

    @cached_property
    def card_pd(self) -> pd.DataFrame:
        return scorecard.card_points(self.kept_bins_pd, self.model, self.params.scale)

    # --- scoring -------------------------------------------------------------
    def probability(self, df: DataFrame) -> DataFrame:
        """``p`` of a bad outcome from the fitted model for raw (filled) rows."""
        cols = scorecard.woe_columns(self.kept_bins_pd, self.model.features)
        return df.withColumn("p", self.model.probability(cols))

    def woe_score(self, df: DataFrame) -> DataFrame:
        """Score from WOE-encoded values: points matched on WOE at 6 decimals."""
        cols = scorecard.woe_columns(self.kept_bins_pd, self.model.features)
        parts = [scorecard.points_from_woe(self.card_pd, f, cols[f]) for f in self.model.features]
        return df.withColumn("score", scorecard.total_score(parts))

    def raw_score(self, df: DataFrame) -> DataFrame:
        """Score from raw values: points by range, 0 where no bin matches."""
        return df.withColumn("score", scorecard.raw_total(self.card_pd, self.model.features))

    def release(self) -> None:
        """Drop the cached counts once no further step is needed."""
        for name, df in (("values", lambda x: x), ("patterns", lambda x: x.df)):
            if name in self.__dict__:
                df(self.__dict__.pop(name)).unpersist()


class _CardSettings(Params):
    """Parameters shared by the estimator and its model."""

    featureCols = Param(Params._dummy(), "featureCols", "numeric columns to choose from", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "column with 1 for bad rows and 0 for good ones", TypeConverters.toString)
    missing = Param(Params._dummy(), "missing", "value that takes the place of nulls", TypeConverters.toFloat)
    minShare = Param(Params._dummy(), "minShare", "least share of rows in a bin", TypeConverters.toFloat)
    minBins = Param(Params._dummy(), "minBins", "least number of bins of a feature", TypeConverters.toInt)
    minIv = Param(Params._dummy(), "minIv", "least information value of a feature", TypeConverters.toFloat)
    maxCorr = Param(Params._dummy(), "maxCorr", "largest absolute correlation with a better feature", TypeConverters.toFloat)
    alpha = Param(Params._dummy(), "alpha", "largest p-value of a chosen feature", TypeConverters.toFloat)
    baseScore = Param(Params._dummy(), "baseScore", "score at the base odds", TypeConverters.toFloat)
    baseOdds = Param(Params._dummy(), "baseOdds", "good-to-bad odds that earn the base score", TypeConverters.toFloat)
    doubling = Param(Params._dummy(), "doubling", "points that double the odds", TypeConverters.toFloat)

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(
            labelCol="label", missing=-1.0, minShare=0.05, minBins=3, minIv=0.02, maxCorr=0.7, alpha=0.1, baseScore=600.0, baseOdds=4.0, doubling=50.0
        )
        self._set(**settings)

    def filled(self, df: DataFrame) -> DataFrame:
        """The features as doubles without nulls."""
        value = F.lit(self.getOrDefault("missing"))
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), value) for c in self.getOrDefault("featureCols")})


class ScorecardEstimator(_CardSettings, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a points scorecard from any table: ``ScorecardEstimator(featureCols=[...], labelCol="y").fit(df)``."""

    def builder(self, df: DataFrame) -> CardBuilder:
        """The steps on the rows of ``df``, for reports on any of them."""
        get = self.getOrDefault
        scale = scorecard.ScoreScale(get("baseScore"), get("baseOdds"), get("doubling"))
        params = CardParams(get("minShare"), get("minBins"), get("minIv"), max_corr=get("maxCorr"), alpha=get("alpha"), scale=scale)
        label = F.col(get("labelCol")).cast("int").alias("_label")
        return CardBuilder(self.filled(df).select(label, *get("featureCols")), get("featureCols"), "_label", params)

    def _fit(self, dataset: DataFrame) -> ScorecardModel:
        steps = self.builder(dataset)
        model = self._copyValues(ScorecardModel())
        model.card, model.logit = steps.card_pd, steps.model
        steps.release()
        return model


class ScorecardModel(_CardSettings, Model, MLReadable, MLWritable):
    """A fitted card; adds ``points`` per feature, ``score`` and ``probability`` of a bad outcome.

    A value below the first bin earns no points and counts as average evidence.
    """

    card: pd.DataFrame
    logit: logistic.LogitFit

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.logit.features
        raw = self.filled(dataset.select(*self.getOrDefault("featureCols"), F.struct("*").alias("_row")))
        points = [scorecard.points_from_raw(self.card, f).cast("int").alias(f) for f in names]
        score, p = scorecard.raw_total(self.card, names), self.logit.probability(scorecard.woe_columns(self.card, names, default=0.0))
        found = raw.select("_row", (F.struct(*points) if names else F.lit(None).cast("int")).alias("points"), score.alias("score"), p.alias("probability"))
        return found.select("_row.*", "points", "score", "probability")

    def frame(self, spark: SparkSession) -> DataFrame:
        """Points per feature and bin."""
        return scorecard.card_frame(spark, self.card)

    def write(self) -> MLWriter:
        return _CardWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CardReader()


class _CardWriter(MLWriter):
    """Stores the settings, the card and the coefficients below one folder."""

    def __init__(self, model: ScorecardModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.frame(self.sparkSession).coalesce(1).write.parquet(f"{path}/card")
        logit = self.model.logit
        rows = [(i, *map(float, x)) for i, x in enumerate(zip(logit.coef, logit.std_err, strict=True))]
        names = [(i, t) for i, t in enumerate(logit.terms)]
        terms = self.sparkSession.createDataFrame(names, "at int, term string")
        terms.join(self.sparkSession.createDataFrame(rows, "at int, coef double, std_err double"), "at").coalesce(1).write.parquet(f"{path}/terms")


class _CardReader(MLReader):
    def load(self, path: str) -> ScorecardModel:
        model = ScorecardModel()
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model.card = self.sparkSession.read.parquet(f"{path}/card").orderBy("variable", "bin").toPandas()
        terms = self.sparkSession.read.parquet(f"{path}/terms").orderBy("at").toPandas()
        model.logit = logistic.LogitFit(list(terms["term"][1:]), np.array(terms["coef"]), np.array(terms["std_err"]))
        return model


def band_report(scored: DataFrame, edges: list[float], label: str, split: str) -> DataFrame:
    """Counts, bad rate and KS of the rows in each score band, named by ``split``."""
    banded = scored.withColumn("band", metrics.band_of("score", [*edges, None]))
    return metrics.gains(banded, "band", label).select(F.lit(split).alias("split"), "band", "num", "bad_num", "bad_rate", "ks")
