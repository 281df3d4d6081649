"""State rates corrected for what the classifiers get wrong on labelled comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import labels, model, split
from forumlens.operators.filters import keep_known_state
from forumlens.plans import scoring_job, training_job
from forumlens.session import scratch_path
from forumlens.sources import tables


def corrected_rates(facts: DataFrame, labelled: DataFrame) -> DataFrame:
    """``state, class, rows, flagged_share, mean_p, p_one, p_zero, true_share`` from scored facts.

    ``labelled`` has the targets and scores of labelled comments that no model learned from.
    If comments of a class score ``p_one`` on average and all others ``p_zero``, a state's mean
    score tells which share of its comments belongs to the class.  The share is NULL where the
    labels don't show a higher score for the class.
    """
    scores = {cls: (f"p_{model.SUFFIX[cls]}", model.SUFFIX[cls]) for cls in model.CLASSES}

    def per_class(row) -> F.Column:
        return F.inline(F.array(*[F.struct(F.lit(cls).alias("class"), *row(cls, p, flag)) for cls, (p, flag) in scores.items()]))

    def mean_for(cls: str, p: str, target: int) -> F.Column:
        return F.avg(F.when(F.col(cls) == target, F.col(p)))

    means = labelled.agg(*[mean_for(cls, p, target).alias(f"{p}_{target}") for cls, (p, _) in scores.items() for target in (0, 1)])
    means = means.select(per_class(lambda cls, p, flag: (F.col(f"{p}_1").alias("p_one"), F.col(f"{p}_0").alias("p_zero"))))
    states = keep_known_state(facts).groupBy("state").agg(F.count("*").alias("rows"), *[F.avg(c).alias(c) for both in scores.values() for c in both])
    states = states.select("state", "rows", per_class(lambda cls, p, flag: (F.col(flag).alias("flagged_share"), F.col(p).alias("mean_p"))))
    # the means are one row per class
    rates = states.join(F.broadcast(means), "class").select("state", "class", "rows", "flagged_share", "mean_p", "p_one", "p_zero")
    share = (F.col("mean_p") - F.col("p_zero")) / (F.col("p_one") - F.col("p_zero"))
    return rates.withColumn("true_share", F.when(F.col("p_one") > F.col("p_zero"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))))


def corrected_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifiers, then estimate each state's true share of positive and of negative comments."""
    model_dir = scratch_path(spark, "sentiment-model")
    training_job.run_training_job(spark, data_dir, model_dir)
    facts = scoring_job.run_scoring_job(spark, data_dir, model_dir, scratch_path(spark, "scored-facts"))
    rows = split.split_halves(labels.labelled_rows(tables.annotations(spark, data_dir), tables.comments(spark, data_dir)))
    held_out = model.pipeline_scorer(model.load_pipeline(model_dir, spark))(rows.where("half = 'test'"))
    return corrected_rates(facts, labels.one_vs_rest(held_out))
