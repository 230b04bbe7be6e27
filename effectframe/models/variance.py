"""Estimate regularization penalties from variance components, without a holdout set.

In a random effects model, the optimal penalty is the ratio of the noise variance to the effect variance. Both are
estimated by expectation maximization (EM). For keys with the same row count, EM needs only the number of keys and the
total of their squared sums. N rows have at most sqrt(2N) distinct counts, so the iterations run on a small summary
table and never rescan the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from effectframe.functions.features import is_finite
from effectframe.functions.sql_text import double, quoted
from effectframe.models.additive import Effect
from effectframe.models.training import aggregate_per_effect
from effectframe.shipping import register_pickle_by_value
from effectframe.storage.scratch import create_local_df

register_pickle_by_value(__name__)

DEFAULT_ITERATIONS = 20

_VARIANCE_SCHEMA = (
    "effect string, n_keys long, noise_var double, effect_var double, penalty double"
)


def estimate_penalties(
    df: DataFrame,
    target: str,
    effects: Sequence[Effect],
    n_iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Estimate ``effect, n_keys, noise_var, effect_var, penalty`` per effect; a constant target gives null estimates."""
    df = df.filter(is_finite(target))
    target_sql = f"double({quoted(target)})"
    summary_exprs = [
        "count(*)",
        f"avg({target_sql})",
        f"var_pop({target_sql})",
        f"min({target_sql}) < max({target_sql})",
    ]
    n_rows, mu, variance, has_variance = df.selectExpr(*summary_exprs).first()
    if not n_rows:
        return create_local_df(
            df.sparkSession,
            [(effect.name, 0, None, None, None) for effect in effects],
            _VARIANCE_SCHEMA,
        )

    def run_em(key: tuple[pa.Scalar], stats: pa.Table) -> pa.Table:
        n, n_keys, sum_ss = (
            stats[name].to_numpy() for name in ("n", "n_keys", "sum_ss")
        )
        noise_var = effect_var = variance / 2
        for _ in range(n_iterations if has_variance else 0):
            divisor = n + noise_var / effect_var
            expected_squares = sum_ss / divisor**2 + n_keys * noise_var / divisor
            effect_var = expected_squares.sum() / n_keys.sum()
            noise_var = max(
                variance + (n * expected_squares - 2 * sum_ss / divisor).sum() / n_rows,
                0.0,
            )
        estimates = (
            (noise_var, effect_var, noise_var / effect_var)
            if has_variance
            else (None,) * 3
        )
        columns = [
            [key[0].as_py()],
            [n_keys.sum()],
            *(pa.array([estimate], pa.float64()) for estimate in estimates),
        ]
        return pa.table(
            columns, names=["effect", "n_keys", "noise_var", "effect_var", "penalty"]
        )

    by_key_df = aggregate_per_effect(
        df, effects, {"n": "count(*)", "s": f"sum({target_sql} - {double(mu)})"}
    )
    by_count_df = by_key_df.groupBy("effect", "n").agg(
        count("*").alias("n_keys"), expr("sum(s * s) AS sum_ss")
    )
    return by_count_df.groupBy("effect").applyInArrow(run_em, _VARIANCE_SCHEMA)
