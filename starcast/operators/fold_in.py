"""Fold new users into a trained factor model without retraining or modifying it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, lit

from starcast.functions.arrays import to_list_array, to_matrix
from starcast.functions.scores import dot
from starcast.operators.factor_blocks import solve_ridge
from starcast.operators.factor_model import FactorModel
from starcast.operators.lookup import join_dimensions
from starcast.settings import FactorSettings


def fold_in_users(
    model: FactorModel, ratings: DataFrame, penalty: float = FactorSettings.penalty
) -> DataFrame:
    """Solve exactly for the ``bias`` and ``factors`` of users in ``ratings`` but not in ``model``.

    Business parameters are held fixed, and are zero for unknown businesses. ``n_seen`` counts the
    ratings of known businesses. ``loss_before`` and ``loss_after`` are the user's regularised loss
    before and after fold-in. Ratings are pre-aggregated to a few sums per user before the shuffle
    by user.
    """
    n_params = model.n_factors + 1

    @arrow_udf("ARRAY<DOUBLE>")
    def solve_ridge_udf(moments: pa.Array) -> pa.Array:
        return to_list_array(
            solve_ridge(to_matrix(moments).reshape(-1, n_params, n_params + 1), penalty)
        )

    residuals_df = join_dimensions(
        ratings, (model.side("business").drop("n"), "business_id")
    ).withColumn("y", col("stars") - model.global_mean - coalesce("bias", lit(0.0)))
    x_exprs = ["1.0D", *(f"coalesce(factors[{i}], 0)" for i in range(model.n_factors))]
    moments_sql = ", ".join(
        f"sum({left} * {right})" for left in x_exprs for right in [*x_exprs, "y"]
    )
    user_stats_df = residuals_df.groupBy("user_id").agg(
        count("*").alias("n"),
        count("bias").alias("n_seen"),
        expr("sum(y * y)").alias("loss_before"),
        expr(f"array({moments_sql})").alias("moments"),
    )
    solved_df = user_stats_df.join(
        model.side("user"), "user_id", "left_anti"
    ).withColumn("terms", solve_ridge_udf("moments"))
    xy_sums = F.filter("moments", lambda _, idx: idx % (n_params + 1) == n_params)
    return solved_df.select(
        "user_id",
        "n",
        "n_seen",
        col("terms")[0].alias("bias"),
        F.slice("terms", 2, model.n_factors).alias("factors"),
        "loss_before",
        (col("loss_before") - dot(col("terms"), xy_sums)).alias("loss_after"),
    )
