"""First-order optimality checks for fitted full-width models.

For η = b + x·β, every model's loss gradient is mean(x · (μ - y)), with μ
= exp(η), η or sigmoid(η).  All gradients, feature deviations and label
statistics come from one aggregate pass over the training rows, whatever
the number of models.  The driver then checks, per coefficient, that the
gradient plus the penalty's (sub)gradient vanishes:

* smooth penalties:  |g_j + p'_j(β_j)| ~ 0;
* L1 with β_j ≠ 0:   |g_j + w_j·sign(β_j)| ~ 0;
* L1 with β_j = 0:   |g_j| <= w_j.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.models import FittedModel

REPORT_SCHEMA = (
    "model string, reg_param double, position int, feature_name string, coefficient double, "
    "gradient double, penalty_gradient double, violation double, within_tolerance boolean"
)


def _mean_response(m: FittedModel) -> Column:
    eta = m.eta()
    if m.spec.family == "poisson":
        return F.exp(eta)
    if m.spec.family == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return eta


def optimality_report(train: DataFrame, models: Sequence[FittedModel], tolerance: float = 1e-5) -> DataFrame:
    """Per model and coefficient: gradient, penalty gradient and KKT violation."""
    enc = models[0].encoder
    xs = enc.value_columns()
    aggs = []
    for j, x in enumerate(xs):
        aggs += [F.stddev_pop(x).alias(f"sp{j}"), F.stddev_samp(x).alias(f"ss{j}")]
    targets = sorted({m.spec.target for m in models})
    for t in targets:
        aggs += [F.avg(t).alias(f"my_{t}"), F.stddev_pop(t).alias(f"sy_{t}")]
    for i, m in enumerate(models):
        r = (_mean_response(m) - F.col(m.spec.target)).alias(f"r{i}")
        aggs.append(F.avg(r).alias(f"g{i}_b"))
        aggs += [F.avg(x * (_mean_response(m) - F.col(m.spec.target))).alias(f"g{i}_{j}") for j, x in enumerate(xs)]
    stats = train.agg(*aggs).first()

    rows = []
    for i, m in enumerate(models):
        lam = m.reg_param
        g0 = stats[f"g{i}_b"]
        rows.append((m.name, lam, -1, "intercept", m.intercept, g0, 0.0, abs(g0), abs(g0) <= tolerance))
        for j, (name, beta) in enumerate(zip(enc.names, m.coefficients)):
            g = stats[f"g{i}_{j}"]
            sp, ss = stats[f"sp{j}"] or 0.0, stats[f"ss{j}"] or 0.0
            if sp == 0.0:
                pen, viol = 0.0, abs(beta)
            elif m.spec.penalty == "l1":
                w = lam * (sp if m.spec.family == "linear" else ss)
                if beta != 0.0:
                    pen = w * (1.0 if beta > 0 else -1.0)
                    viol = abs(g + pen)
                else:
                    pen, viol = 0.0, max(abs(g) - w, 0.0)
            else:
                if m.spec.family == "poisson":
                    pen = lam * stats[f"my_{m.spec.target}"] * beta
                elif m.spec.family == "linear":
                    pen = lam / stats[f"sy_{m.spec.target}"] * sp * sp * beta
                else:
                    pen = lam * ss * ss * beta
                viol = abs(g + pen)
            rows.append((m.name, lam, j, name, beta, g, pen, viol, viol <= tolerance))
    return train.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
