"""Evaluation metrics as grouped aggregates.

RMSE is the square root of the unweighted mean squared error on the label's
own scale; accuracy is the unweighted share of rows whose prediction equals
the label.  Both are single partial + final aggregates, so any number of
groups (runs, models, splits, segments) is measured in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.distributions import area_under_curve


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rmse_expr(label: Column | str, prediction: Column | str) -> Column:
    err = _col(label) - _col(prediction)
    return F.sqrt(F.avg(err * err))


def accuracy_expr(label: Column | str, prediction: Column | str) -> Column:
    return F.avg((_col(label) == _col(prediction)).cast("double"))


def poisson_deviance(label: Column | str, prediction: Column | str) -> Column:
    """A row's Poisson deviance 2·(y·ln(y/μ) - (y - μ)), where y·ln(y/μ) is 0 when y is 0."""
    y, mu = _col(label), _col(prediction)
    return 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(0.0) - (y - mu))


def confusion(scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn and the predicted-positive rate; positive means 1.0."""
    rows = scored.filter(F.col(prediction).isNotNull())
    lp = F.col(label) == 1.0
    pp = F.col(prediction) == 1.0
    lp = F.coalesce(lp, F.lit(False))
    counts = rows.groupBy(*by).agg(
        F.count_if(lp & pp).alias("tp"),
        F.count_if(~lp & pp).alias("fp"),
        F.count_if(~lp & ~pp).alias("tn"),
        F.count_if(lp & ~pp).alias("fn"),
    )
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return counts.withColumn("predicted_positive_rate", (F.col("tp") + F.col("fp")) / total)


def discrimination(scored: DataFrame) -> DataFrame:
    """How well probabilities tell two classes apart, per model and split.

    ``scored`` has ``model``, ``split`` ('train' or 'test'), the class ``claim`` and its probability
    ``p``.  The base loss is that of the train rows' share of claims as everyone's probability.
    """
    group = ["model", "split"]
    base = scored.where("split = 'train'").groupBy("model").agg(F.avg(F.col("claim").cast("int")).alias("base"))
    sums = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("claim").alias("positives"),
        F.avg(-F.log(F.when(F.col("claim"), F.col("p")).otherwise(1 - F.col("p")))).alias("log_loss"),
    )
    share = F.col("positives") / F.col("n")
    base_loss = -(F.when(share > 0, share * F.log("base")).otherwise(0.0) + F.when(share < 1, (1 - share) * F.log(1 - F.col("base"))).otherwise(0.0))
    auc = area_under_curve(scored, group, "p", F.col("claim"))
    return sums.join(auc, group).join(base, "model", "left").select(*group, "n", "positives", "auc", "log_loss", base_loss.alias("base_log_loss"))
