"""Training and applying the two one-vs-rest sentiment classifiers with MLlib.

Features are the presence (0/1) of each vocabulary term among a row's
n-grams (``CountVectorizerModel`` with ``binary=True`` over a vocabulary sorted
by code point, so indices never depend on partitioning).  Each class gets an
L2-penalised logistic regression; the penalty is chosen by k-fold
cross-validated AUC on seeded, id-based folds and the winner is refitted on
the whole training half.  Vocabulary and both classifiers are saved together
as one ``PipelineModel`` so that a reloaded artifact can score new text.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.operators.metrics import auc_table, auc_value

CLASSES = ("positive", "negative")
# Output column suffix of each class inside the saved pipeline.
SUFFIX = {"positive": "pos", "negative": "neg"}

MAX_ITER = 10
REG_PARAM = 1.0
FOLDS = 5


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """Vocabulary terms sorted by code point.  MLlib keeps the vocabulary on the driver, so this is a collect."""
    terms = sorted(r["term"] for r in vocabulary.select("term").collect())
    if not terms:
        raise ValueError("the vocabulary is empty: no term reaches the minimum document frequency")
    return terms


def vectorizer(terms: Sequence[str], input_col: str = "grams", output_col: str = "features") -> CountVectorizerModel:
    """Binary presence vectorizer over a fixed, sorted vocabulary; unknown terms are ignored."""
    return CountVectorizerModel.from_vocabulary(list(terms), inputCol=input_col, outputCol=output_col, binary=True)


def _check_two_classes(df: DataFrame, label_col: str) -> None:
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label_col)).alias("k")).first()
    n, k = r["n"], r["k"] or 0
    if n == 0 or k == 0 or k == n:
        raise ValueError(f"training data for {label_col!r} has a single class ({k} of {n} rows are 1)")


def train_classifier(df: DataFrame, label_col: str, reg: float = REG_PARAM, max_iter: int = MAX_ITER, features_col: str = "features") -> LogisticRegressionModel:
    """Binary L2 logistic regression with intercept and standardized features.

    In every step of the optimizer each partition sends a vector as wide as the features.
    One partition per core keeps that traffic the same however many rows there are.
    """
    df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    _check_two_classes(df, label_col)
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )
    return lr.fit(df.withColumn(label_col, F.col(label_col).cast("double")))


def class_probability(model: LogisticRegressionModel, df: DataFrame, out_col: str = "p") -> DataFrame:
    """``df`` plus the class-1 probability of ``model`` (all model output columns dropped)."""
    tmp = "__prob"
    m = model.copy()
    m.setProbabilityCol(tmp).setRawPredictionCol("__raw").setPredictionCol("__pred")
    return m.transform(df).withColumn(out_col, vector_to_array(F.col(tmp))[1]).drop(tmp, "__raw", "__pred")


@dataclass
class CrossValidation:
    """Per-penalty mean fold AUC, the chosen penalty and the model refitted with it."""

    label_col: str
    results: list[tuple[float, float | None]] = field(default_factory=list)
    chosen: float = REG_PARAM
    model: LogisticRegressionModel | None = None

    @property
    def chosen_auc(self) -> float | None:
        return dict(self.results)[self.chosen]


def cross_validate(
    train: DataFrame,
    label_col: str,
    reg_grid: Sequence[float] = (REG_PARAM,),
    folds: int = FOLDS,
    fold_col: str = "fold",
    max_iter: int = MAX_ITER,
    parallelism: int = FOLDS,
) -> CrossValidation:
    """Choose the penalty by mean AUC over ``folds`` disjoint folds (ties to the smaller penalty), then refit.

    ``train`` needs ``features``, ``label_col`` and ``fold_col`` (0..folds-1).
    Fold fits are submitted from ``parallelism`` driver threads, so their
    Spark jobs share the cluster instead of running one after another.
    """
    cv = CrossValidation(label_col)
    grid = sorted(set(float(r) for r in reg_grid))

    def fold_auc(task: tuple[float, int]) -> float | None:
        reg, k = task
        model = train_classifier(train.where(F.col(fold_col) != k), label_col, reg, max_iter)
        return auc_value(class_probability(model, train.where(F.col(fold_col) == k)), label_col, "p")

    tasks = [(reg, k) for reg in grid for k in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        aucs = list(pool.map(fold_auc, tasks))
    for reg in grid:
        known = [a for (r, _), a in zip(tasks, aucs) if r == reg and a is not None]
        cv.results.append((reg, sum(known) / len(known) if known else None))
    best = max(cv.results, key=lambda r: (r[1] if r[1] is not None else float("-inf"), -r[0]))
    cv.chosen = best[0]
    cv.model = train_classifier(train, label_col, cv.chosen, max_iter)
    return cv


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, terms: Sequence[str]) -> DataFrame:
    """``term, weight``: one row per vocabulary term plus a NULL-term row for the intercept."""
    coefs = model.coefficients.toArray().tolist()
    rows = [(t, float(w)) for t, w in zip(terms, coefs)] + [(None, float(model.intercept))]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def top_weighted_terms(coefs: DataFrame, k: int = 20) -> DataFrame:
    """``direction, rank, term, weight``: the ``k`` largest (up) and most negative (down) weights, ties by term.

    Each direction is an ordered limit (a distributed top-k); ranks are then
    numbered over at most ``k`` rows.  The NULL-term intercept row is excluded.
    """
    from pyspark.sql import Window

    terms = coefs.where(F.col("term").isNotNull())
    out = None
    for direction, order in (("up", F.col("weight").desc()), ("down", F.col("weight").asc())):
        top = terms.orderBy(order, F.col("term").asc()).limit(k)
        ranked = top.select(
            F.lit(direction).alias("direction"),
            F.row_number().over(Window.orderBy(order, F.col("term").asc())).cast("int").alias("rank"),
            "term",
            "weight",
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def sentiment_pipeline(vec: CountVectorizerModel, models: dict[str, LogisticRegressionModel]) -> PipelineModel:
    """One artifact: vectorizer, then each class's classifier writing ``prob_<suffix>`` columns."""
    stages = [vec]
    for cls in CLASSES:
        m = models[cls].copy()
        s = SUFFIX[cls]
        m.setFeaturesCol(vec.getOutputCol()).setProbabilityCol(f"prob_{s}").setRawPredictionCol(f"raw_{s}").setPredictionCol(f"pred_{s}")
        stages.append(m)
    return PipelineModel(stages=stages)


def pipeline_scorer(model: PipelineModel):
    """A per-row scorer: ``df`` with ``grams`` -> ``df`` plus ``p_pos`` and ``p_neg``."""

    def score(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        drop = [c for c in out.columns if c not in df.columns and not c.startswith("prob_")]
        out = out.drop(*drop)
        for cls in CLASSES:
            s = SUFFIX[cls]
            out = out.withColumn(f"p_{s}", vector_to_array(F.col(f"prob_{s}"))[1]).drop(f"prob_{s}")
        return out

    return score


def save_pipeline(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    w = model.write()
    (w.overwrite() if overwrite else w).save(path)


def load_pipeline(path: str, spark: SparkSession | None = None) -> PipelineModel:
    r = PipelineModel.read()
    if spark is not None:
        r = r.session(spark)
    return r.load(path)


def holdout_auc(scored: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """``class, n_rows, n_positive, auc`` of ``p_<suffix>`` against each class target."""
    parts = [auc_table(scored, cls, f"p_{SUFFIX[cls]}").select(F.lit(cls).alias("class"), "*") for cls in classes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate in memory, spilling to disk; lost blocks are recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
