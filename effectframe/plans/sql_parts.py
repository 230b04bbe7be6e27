"""Common table expressions (CTEs) used to build the DuckDB reference queries for the jobs.

They implement the definitions literally, with plain window functions and per-row residuals, and share none of the Spark
jobs' optimizations. This makes them an independent check on the Spark results.
"""

from __future__ import annotations

from collections.abc import Sequence

Step = tuple[str, float | str]
"""An effect's key column and its penalty, given as a number or a SQL expression."""

NAMED_KEYS = {"movie": "movie_id", "user": "user_id", "genres": "genres"}
STANDARD_STEPS: tuple[Step, ...] = (("movie_id", 2), ("user_id", 5), ("genres", 1))

VALID_DAY = "CASE WHEN ts BETWEEN 1 AND 4102444799 THEN DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) END"
VALID_MONTH = f"CAST(date_trunc('month', {VALID_DAY}) AS DATE)"
GENRE_COUNT = "CAST(len(list_distinct([label FOR label IN string_split(genres, '|') IF label != ''])) AS INTEGER)"
GRID = "grid AS (SELECT step * 0.25::DOUBLE AS penalty FROM range(41) AS steps(step))"


def build_query(*parts: str) -> str:
    """Build a query from a list of CTEs followed by the final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def with_genres(name: str, table: str, condition: str = "isfinite(rating)") -> str:
    return f"""{name} AS MATERIALIZED (
        SELECT t.*, m.title, m.genres FROM {table} t LEFT JOIN movies m USING (movie_id) WHERE {condition})"""


HISTORY = with_genres("history", "ratings")
PROBE = with_genres("probe", "probe_ratings")
FEED = with_genres("feed", "(SELECT DISTINCT * FROM rating_feed)")


def all_keys_in(source: str, alias: str) -> str:
    """Build a predicate that checks whether every key of the row ``alias`` exists in ``source``."""
    predicates = (
        f"EXISTS (FROM {source} o WHERE o.{key} IS NOT DISTINCT FROM {alias}.{key})"
        for key in NAMED_KEYS.values()
    )
    return f"({' AND '.join(predicates)})"


def ordered_strata_cte(
    name: str,
    source: str,
    label: str,
    row_id: str = "rating_id",
    target: str = "rating",
) -> str:
    """Build CTEs that add ``stratum``, ``stratum_size`` and a 1-based ``draw_position`` to ``source``."""
    return f"""{name}_breaks AS (
        SELECT DISTINCT unnest(quantile_cont({target}, [0, 0.25, 0.5, 0.75, 1])) AS value FROM {source}),
    {name} AS MATERIALIZED (
        SELECT *,
               count(*) OVER (PARTITION BY stratum) AS stratum_size,
               row_number() OVER (PARTITION BY stratum ORDER BY md5('1:{label}:' || {row_id}), {row_id})
                   AS draw_position
        FROM (SELECT *, (SELECT count(*)::INTEGER FROM {name}_breaks
                         WHERE value < s.{target} AND value > (SELECT min(value) FROM {name}_breaks)) AS stratum
              FROM {source} s))"""


def sample_cte(
    name: str,
    source: str,
    label: str,
    row_id: str = "rating_id",
    target: str = "rating",
) -> str:
    """Build CTEs that add ``stratum`` to ``source`` and flag a 10% stratified sample as ``picked``."""
    return f"""{ordered_strata_cte(f"{name}_order", source, label, row_id, target)},
    {name} AS (
        SELECT * EXCLUDE (stratum_size, draw_position), draw_position <= (stratum_size + 9) // 10 AS picked
        FROM {name}_order)"""


def held_out(name: str, source: str, label: str, row_id: str = "rating_id") -> str:
    """Build CTEs that split ``source`` into the holdout ``{name}_held`` and the remainder ``{name}_rest``.

    The CTE ``{name}`` contains all rows, with ``stratum``, ``picked`` and ``held`` added.
    """
    return f"""{sample_cte(f"{name}_sample", source, label, row_id)},
    {name}_unpicked AS (FROM {name}_sample WHERE NOT picked),
    {name} AS MATERIALIZED (SELECT *, picked AND {all_keys_in(f"{name}_unpicked", "s")} AS held FROM {name}_sample s),
    {name}_rest AS (SELECT * EXCLUDE (stratum, picked, held) FROM {name} WHERE NOT held),
    {name}_held AS (SELECT * EXCLUDE (stratum, picked, held) FROM {name} WHERE held)"""


def three_way_split(row_id: str = "rating_id") -> str:
    """Build CTEs that split ``history`` into ``dev`` and ``validation``, then ``dev`` into ``train`` and ``test``.

    The CTE ``splits`` contains all rows, labeled by a ``split`` column.
    """
    return f"""{held_out("outer_split", "history", "validation", row_id)},
    dev AS (FROM outer_split_rest), validation AS (FROM outer_split_held),
    {held_out("inner_split", "dev", "test", row_id)},
    train AS (FROM inner_split_rest), test AS (FROM inner_split_held),
    splits AS (SELECT *, 'train' AS split FROM train
               UNION ALL SELECT *, 'test' FROM test
               UNION ALL SELECT *, 'validation' FROM validation)"""


def tuning_ctes(repeats: int = 5, row_id: str = "rating_id") -> str:
    """Build CTEs for the holdouts of ``train`` (``tune1``, ...), their RMSE ``curves`` and the penalty ``winners``."""
    reps = range(1, repeats + 1)
    curve_queries = (f"""SELECT '{effect}' AS effect, {rep} AS rep, penalty,
                   (SELECT sqrt(avg((h.rating - mu - s / (n + penalty)) ^ 2))
                    FROM tune{rep}_held h JOIN (
                        SELECT {key}, mu, sum(rating - mu) AS s, count(*) AS n
                        FROM (SELECT *, avg(rating) OVER () AS mu FROM tune{rep}_rest) GROUP BY ALL
                    ) f ON h.{key} IS NOT DISTINCT FROM f.{key}) AS rmse
            FROM grid""" for rep in reps for effect, key in NAMED_KEYS.items())
    return f"""{", ".join(held_out(f"tune{rep}", "train", f"tune{rep}", row_id) for rep in reps)},
    {GRID},
    curves AS MATERIALIZED (SELECT *, {is_best("effect, rep", "penalty")} FROM ({" UNION ALL ".join(curve_queries)})),
    winners AS MATERIALIZED (
        SELECT *, coalesce(avg(best_penalty) OVER (PARTITION BY effect), 0) AS tuned_penalty
        FROM (SELECT effect, rep, max(penalty) FILTER (is_best) AS best_penalty, max(rmse) FILTER (is_best) AS best_rmse
              FROM curves GROUP BY ALL))"""


TUNED_STEPS: tuple[Step, ...] = tuple(
    (key, f"(SELECT max(tuned_penalty) FROM winners WHERE effect = '{effect}')")
    for effect, key in NAMED_KEYS.items()
)


def is_best(partition_columns: str, penalty_columns: str) -> str:
    window_spec = f"PARTITION BY {partition_columns} ORDER BY round(rmse, 12) NULLS LAST, {penalty_columns}"
    return f"rmse IS NOT NULL AND row_number() OVER ({window_spec}) = 1 AS is_best"


def model(
    name: str,
    source: str,
    steps: Sequence[Step] = STANDARD_STEPS,
    target: str = "rating",
) -> str:
    """Build CTEs that fit a model on ``source``: ``{name}_mean``, plus ``{name}_{key}`` (``n``, ``bias``) per key."""
    ctes = [
        f"{name}_mean AS (SELECT count(*) AS n, avg({target}) AS mu FROM {source})",
        f"{name}_left0 AS (SELECT *, {target} - (SELECT mu FROM {name}_mean) AS residual FROM {source})",
    ]
    for index, (key, penalty) in enumerate(steps):
        ctes += [
            f"""{name}_{key} AS MATERIALIZED (
                SELECT {key}, count(*) AS n, sum(residual) / (count(*) + {penalty}) AS bias
                FROM {name}_left{index} GROUP BY {key})""",
            f"""{name}_left{index + 1} AS (
                SELECT r.* REPLACE (r.residual - e.bias AS residual)
                FROM {name}_left{index} r JOIN {name}_{key} e ON r.{key} IS NOT DISTINCT FROM e.{key})""",
        ]
    return ",\n".join(ctes)


def score_cte(
    name: str, source: str, model_name: str, steps: Sequence[Step] = STANDARD_STEPS
) -> str:
    """Build a CTE that adds ``{key}_n``, ``{key}_bias``, ``prediction`` and ``fallback`` to ``source``.

    If a key was not seen in training, ``prediction`` is NULL, while ``fallback`` treats its bias as zero.
    """
    keys = [key for key, _ in steps]
    mu = f"(SELECT mu FROM {model_name}_mean)"
    joins = [
        f"LEFT JOIN {model_name}_{key} e_{key} ON s.{key} IS NOT DISTINCT FROM e_{key}.{key}"
        for key in keys
    ]
    return f"""{name} AS (
        SELECT s.*, {"".join(f"e_{key}.n AS {key}_n, e_{key}.bias AS {key}_bias, " for key in keys)}
               {" + ".join([mu, *(f"e_{key}.bias" for key in keys)])} AS prediction,
               {" + ".join([mu, *(f"coalesce(e_{key}.bias, 0)" for key in keys)])} AS fallback
        FROM {source} s {" ".join(joins)})"""


def fit_and_score(
    name: str,
    train_source: str,
    holdout_source: str,
    steps: Sequence[Step] = STANDARD_STEPS,
) -> str:
    return f"{model(f'{name}_fit', train_source, steps)},\n{score_cte(name, holdout_source, f'{name}_fit', steps)}"


def effect_rows_sql(model_name: str, named_keys: dict[str, str] = NAMED_KEYS) -> str:
    """Build a SELECT of ``effect, key_value, n, bias`` for a model's global mean and all its effect values."""
    effect_queries = (
        f"SELECT '{effect}', {key}::VARCHAR, n, bias FROM {model_name}_{key}"
        for effect, key in named_keys.items()
    )
    mean_query = f"SELECT 'mu' AS effect, NULL::VARCHAR AS key_value, n, mu AS bias FROM {model_name}_mean"
    return " UNION ALL ".join([mean_query, *effect_queries])


def rmse(prediction: str = "prediction") -> str:
    return f"sqrt(avg((rating - {prediction}) ^ 2))"


SCORED_PROBE = f"{HISTORY}, {PROBE}, {fit_and_score('scored', 'history', 'probe')}"
COVERED_PROBE = f"{SCORED_PROBE}, covered AS (FROM scored WHERE prediction IS NOT NULL)"
