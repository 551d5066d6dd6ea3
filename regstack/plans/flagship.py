"""The flagship question: which ridge penalty predicts best on held-out rows?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.operators import linear
from regstack.operators.evaluate import metric_aggs
from regstack.plans.common import FEATURES, TARGET, split_tracts

PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)


def ridge_penalty_leaderboard(spark: SparkSession, tables_dir: str,
                              alphas=PENALTIES) -> DataFrame:
    """Ridge for each penalty (0 = least squares), ranked by test R-squared.

    Two Spark jobs whatever the number of penalties: one moment aggregation
    over the training rows, then one pass over the test rows that scores
    every penalty's predictions side by side.
    """
    _, train, test = split_tracts(spark, tables_dir)
    m = linear.moments(train, FEATURES, TARGET)
    fits = []
    for a in alphas:
        w, b = linear.solve_ridge(m, float(a), True)
        fits.append((float(a), linear.LinearFit(list(FEATURES), w, b)))
    scored = test.select(TARGET, *[f.prediction().alias(f"p{i}") for i, (_, f) in enumerate(fits)])
    aggs = []
    for i in range(len(fits)):
        aggs.append(F.struct(*metric_aggs(TARGET, f"p{i}")).alias(f"m{i}"))
    row = scored.agg(*aggs).first()
    rows = []
    for i, (a, _) in enumerate(fits):
        r = row[f"m{i}"]
        rows.append((a, r["n"], r["r2"], r["rmse"], r["mae"], r["mape"]))
    rows.sort(key=lambda t: (-(t[2] if t[2] is not None else float("-inf")), t[0]))
    out = [(i + 1, *t) for i, t in enumerate(rows)]
    return spark.createDataFrame(out, "rank INT, alpha DOUBLE, n_test BIGINT, r2 DOUBLE, rmse DOUBLE, "
                                      "mae DOUBLE, mape DOUBLE")
