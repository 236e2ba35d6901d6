"""Training, scoring and persisting the attack classifiers.

Samples are ``(..., label double, features array<double>)``.  Training uses
``pyspark.ml`` estimators, which aggregate over the partitions in parallel:

* multinomial naive Bayes with smoothing 1 (the default algorithm),
* binary logistic regression without intercept, scaling or penalty,
* binary linear SVM with L2 penalty 0.01, without intercept or scaling.

``pyspark.ml`` classifiers predict class *indices*.  Labels are therefore
indexed in ascending order before fitting (so ties in naive Bayes go to the
smallest label) and predictions are mapped back to the original class ids;
the mapping is saved with the model.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.schemas import NUM_FEATURES

NAIVE_BAYES = "naive_bayes"
LOGISTIC = "logistic"
SVM = "svm"

# Accepted algorithm names (case ignored).  "NativeBayes" is the historical
# spelling of naive Bayes and stays accepted.
ALGORITHM_NAMES = {
    "nativebayes": NAIVE_BAYES,
    "naivebayes": NAIVE_BAYES,
    "logisticregression": LOGISTIC,
    "svm": SVM,
}

_VEC = "_features_vec"
_IDX = "_label_index"


def algorithm_for(name: str) -> str:
    """Resolve an algorithm name; unknown names raise ``ValueError``."""
    key = (name or "").strip().lower()
    if key not in ALGORITHM_NAMES:
        raise ValueError(f"unknown algorithm {name!r}; expected one of NaiveBayes, LogisticRegression, SVM")
    return ALGORITHM_NAMES[key]


# --------------------------------------------------------------------- split

def split_bounds(weights: tuple[float, ...]) -> list[str]:
    """Four-hex-digit cut points for cumulative ``weights`` (0.7, 0.9 -> b333, e666)."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(format(int(acc * 65536), "04x"))
    return bounds


def split_bucket(key: Column, seed: int = 11) -> Column:
    """First four lower-case hex digits of md5('<seed>:' + key)."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 4)


def assign_split(
    samples: DataFrame,
    weights: tuple[float, ...] = (0.7, 0.2, 0.1),
    seed: int = 11,
    names: tuple[str, ...] = ("train", "test", "holdout"),
) -> DataFrame:
    """Add ``split`` by hashing each sample's (file_name, line_no).

    Unlike ``randomSplit``, the part a row lands in depends only on its key,
    so the split is the same for any partitioning and on re-runs after
    executor loss.
    """
    key = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    h = split_bucket(key, seed)
    bounds = split_bounds(weights)
    expr = F.when(h < bounds[0], names[0])
    for b, n in zip(bounds[1:], names[1:-1]):
        expr = expr.when(h < b, n)
    return samples.withColumn("split", expr.otherwise(names[-1]))


def split_part(samples: DataFrame, part: str, **kw) -> DataFrame:
    return assign_split(samples, **kw).where(F.col("split") == part).drop("split")


# ------------------------------------------------------------------- labels



def with_vector(df: DataFrame, features_col: str = "features") -> DataFrame:
    return df.withColumn(_VEC, array_to_vector(F.col(features_col)))


def index_label(labels: list[float]) -> Column:
    """Class index of ``label`` in the ascending ``labels`` list."""
    arr = F.array(*[F.lit(float(v)) for v in labels])
    return (F.array_position(arr, F.col("label")) - 1).cast("double")


def label_of_index(labels: list[float], idx: Column) -> Column:
    arr = F.array(*[F.lit(float(v)) for v in labels])
    return F.element_at(arr, idx.cast("int") + 1)


def valid_features(features: Column, width: int = NUM_FEATURES, negative: bool = False) -> Column:
    """Non-null, ``width`` values, none null and, unless ``negative`` is set, none negative."""
    return (
        features.isNotNull()
        & (F.size(features) == width)
        & F.forall(features, lambda x: x.isNotNull() & ((x >= 0) | F.lit(negative)))
    )


# ------------------------------------------------------------------- models

@dataclass
class TrainedModel:
    """A fitted ``pyspark.ml`` model with the class ids behind its indices."""

    algorithm: str
    model: object
    labels: list[float] = field(default_factory=list)

    def save(self, path: str) -> None:
        """Save the model and its label mapping under ``path``."""
        self.model.write().overwrite().save(f"{path}/model")
        spark = SparkSession.getActiveSession()
        meta = json.dumps({"algorithm": self.algorithm, "labels": self.labels})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TrainedModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        loader = {NAIVE_BAYES: NaiveBayesModel, LOGISTIC: LogisticRegressionModel, SVM: LinearSVCModel}[meta["algorithm"]]
        return TrainedModel(meta["algorithm"], loader.load(f"{path}/model"), [float(v) for v in meta["labels"]])

    def weights(self) -> list[float]:
        return list(self.model.coefficients.toArray())


def label_summary(train: DataFrame) -> list[float]:
    """Sorted distinct labels, checking in the same pass that no feature is negative.

    One row per class reaches the driver, as in the fitted model.
    """
    per_label = train.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.min(F.array_min("features")).alias("lowest")
    )
    rows = per_label.collect()
    if any(r["lowest"] is not None and r["lowest"] < 0 for r in rows):
        raise ValueError("naive Bayes needs non-negative features; a negative value was found")
    return sorted(float(r["label"]) for r in rows)


def train_naive_bayes(train: DataFrame, smoothing: float = 1.0) -> TrainedModel:
    """Multinomial naive Bayes with Laplace smoothing over the train rows."""
    labels = label_summary(train)
    data = with_vector(train).withColumn(_IDX, index_label(labels))
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol=_VEC, labelCol=_IDX)
    return TrainedModel(NAIVE_BAYES, nb.fit(data), labels)


def binary_only(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("label").isin(0.0, 1.0))


def rejected_labels(samples: DataFrame) -> DataFrame:
    """Samples whose label is not 0 or 1, which the linear models reject."""
    return samples.where(~F.col("label").isin(0.0, 1.0) | F.col("label").isNull())


def _fit_linear(estimator, train: DataFrame, algorithm: str) -> TrainedModel:
    data = with_vector(binary_only(train)).withColumn(_IDX, F.col("label"))
    # Iterative solvers pass over the rows up to max_iter times.
    data = data.select(_VEC, _IDX).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = estimator.fit(data)
    finally:
        data.unpersist()
    return TrainedModel(algorithm, model, [0.0, 1.0])


def train_logistic(train: DataFrame, max_iter: int = 100) -> TrainedModel:
    """Binary logistic regression: no intercept, raw scale, no penalty."""
    lr = LogisticRegression(
        maxIter=max_iter, regParam=0.0, fitIntercept=False, standardization=False,
        family="binomial", featuresCol=_VEC, labelCol=_IDX,
    )
    return _fit_linear(lr, train, LOGISTIC)


def train_svm(train: DataFrame, max_iter: int = 100, reg_param: float = 0.01) -> TrainedModel:
    """Binary linear SVM: hinge loss plus ``reg_param * |w|^2 / 2``, no intercept, raw scale."""
    svc = LinearSVC(
        maxIter=max_iter, regParam=reg_param, fitIntercept=False, standardization=False,
        featuresCol=_VEC, labelCol=_IDX,
    )
    return _fit_linear(svc, train, SVM)


def train(train_rows: DataFrame, algorithm: str) -> TrainedModel:
    algo = algorithm_for(algorithm) if algorithm not in (NAIVE_BAYES, LOGISTIC, SVM) else algorithm
    if algo == NAIVE_BAYES:
        return train_naive_bayes(train_rows)
    if algo == LOGISTIC:
        return train_logistic(train_rows)
    return train_svm(train_rows)


def score(model: TrainedModel, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``prediction`` (an original class id) to every row of ``df``.

    Rows whose features are unusable (null, wrong width, null values and, for
    naive Bayes, negative ones) get a null prediction instead of failing the job.  One pass: such
    rows are scored on a zero vector and their prediction is then nulled.
    """
    width = _model_width(model)
    ok = F.coalesce(valid_features(F.col(features_col), width, negative=model.algorithm != NAIVE_BAYES), F.lit(False))
    zeros = F.array_repeat(F.lit(0.0), width)
    prepared = df.withColumn("_ok", ok).withColumn(
        _VEC, array_to_vector(F.when(F.col("_ok"), F.col(features_col)).otherwise(zeros))
    )
    m = model.model
    m.setFeaturesCol(_VEC)
    m.setPredictionCol("_pred_index")
    if hasattr(m, "setRawPredictionCol"):
        m.setRawPredictionCol("_raw_prediction")
    if hasattr(m, "setProbabilityCol"):
        m.setProbabilityCol("_probability")
    scored = m.transform(prepared)
    prediction = F.when(F.col("_ok"), label_of_index(model.labels, F.col("_pred_index")))
    return scored.withColumn("prediction", prediction).select(*df.columns, "prediction")


def _model_width(model: TrainedModel) -> int:
    return int(model.model.numFeatures)


# ---------------------------------------------------------- model as tables

def naive_bayes_parameters(spark: SparkSession, model: TrainedModel) -> DataFrame:
    """One row per (label, feature): the class log prior and the feature's log probability."""
    pi = model.model.pi.toArray()
    theta = model.model.theta.toArray()
    rows = [
        (float(lbl), j + 1, float(pi[c]), float(theta[c][j]))
        for c, lbl in enumerate(model.labels)
        for j in range(theta.shape[1])
    ]
    return spark.createDataFrame(rows, "label double, feature int, log_prior double, theta double")


def class_priors(spark: SparkSession, model: TrainedModel) -> DataFrame:
    """Naive Bayes classes and their smoothed log prior probabilities."""
    pi = model.model.pi.toArray()
    rows = [(float(lbl), float(pi[c])) for c, lbl in enumerate(model.labels)]
    return spark.createDataFrame(rows, "label double, log_prior double")


def linear_weights(spark: SparkSession, model: TrainedModel) -> DataFrame:
    """One row per feature (1-based) with its fitted weight."""
    rows = [(j + 1, float(w)) for j, w in enumerate(model.weights())]
    return spark.createDataFrame(rows, "feature int, weight double")
