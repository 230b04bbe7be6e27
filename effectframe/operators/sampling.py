"""Exact, seeded, stratified sampling without a full sort or shuffle.

Rows are stratified by the quartiles of a target column. Within a stratum, they are ordered by the MD5 of
``seed:label:id``, so the order is reproducible across runs, file layouts and tools. Selecting the first k rows only
requires the k-th smallest hash. Hashes are uniformly distributed, so this cutoff lies in a narrow window around k/n:
one scan counts the rows below the window and sorts only those inside it (about 4 * sqrt(n) for a 10% sample). Sample
membership is then a simple column expression.

The first three hex digits of a row's hash, its *hash prefix*, resolve nearly every comparison. Callers that read the
sample repeatedly can stage the rows with their hash prefixes, so that each row is hashed only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from effectframe.functions.features import is_finite
from effectframe.functions.hashing import md5_prefix_as_int
from effectframe.functions.sql_text import double, quoted, text
from effectframe.operators.quantiles import Bin, exact_quantiles, first_histogram

# By default, sample 10% of each quartile stratum with seed 1.
DEFAULT_FRACTION = 0.1
DEFAULT_SEED = 1
QUARTILES = tuple(Fraction(quarter, 4) for quarter in range(5))

# Half-width of the search window, in standard deviations. A miss (2 in a billion) only triggers a wider search.
WINDOW_DEVIATIONS = 6.0
_HASH_SPACE_SIZE = 16**32
_HASH_PREFIX_DIGITS = 3
_HASH_PREFIX_COLUMN_PREFIX = "_lead_"

# With at least this many hash prefixes per row, batch hashing outweighs the cost of serializing the ids to Python.
HASH_PREFIX_COUNT_THRESHOLD = 3

Quota = Callable[[int], int]
"""Maps a stratum's row count to the number of rows to sample from it."""


def share_rounded_up(fraction: float | Fraction) -> Quota:
    """Return the quota ``ceil(n * fraction)``, using exact arithmetic so that floating-point error cannot add a row."""
    exact_fraction = Fraction(str(fraction))
    if not 0 <= exact_fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not {fraction}.")
    return lambda n: math.ceil(n * exact_fraction)


@dataclass(frozen=True)
class Strata:
    """Quartile strata of a target, with inclusive upper bounds. Equal quartiles merge, leaving one to four strata."""

    target: str
    upper_ends: tuple[float, ...]
    sizes: tuple[int, ...]
    histogram: tuple[Bin, ...]

    @classmethod
    def of(
        cls, df: DataFrame, target: str, histogram: Sequence[Bin] | None = None
    ) -> Strata:
        histogram = first_histogram(df, target) if histogram is None else histogram
        breaks = list(dict.fromkeys(exact_quantiles(df, target, QUARTILES, histogram)))
        upper_bounds = breaks[1:] or breaks
        cumulative_counts = [0, *(bound.n_at_or_below for bound in upper_bounds)]
        sizes = tuple(
            current - previous
            for previous, current in zip(cumulative_counts, cumulative_counts[1:])
        )
        return cls(
            target,
            tuple(bound.value for bound in upper_bounds),
            sizes,
            tuple(histogram),
        )

    @property
    def number_sql(self) -> str:
        """SQL expression for a row's zero-based stratum index."""
        exceeds_bounds = [
            f"int({quoted(self.target)} > {double(bound)})"
            for bound in self.upper_ends[:-1]
        ]
        return f"({' + '.join(exceeds_bounds) or 0})"


@dataclass(frozen=True)
class RandomOrder:
    """A seeded, hash-based row ordering. Row ids must be unique and non-null."""

    id_column: str
    seed: int
    label: str

    @property
    def prefix(self) -> str:
        return f"{self.seed}:{self.label}:"

    @property
    def lead(self) -> str:
        """Name of the hash prefix column that ``with_hash_prefixes`` adds for this ordering."""
        return f"{_HASH_PREFIX_COLUMN_PREFIX}{self.prefix.encode().hex()}"

    @property
    def digest_sql(self) -> str:
        return f"md5(concat({text(self.prefix)}, string({quoted(self.id_column)})))"


def with_hash_prefixes(df: DataFrame, orders: Sequence[RandomOrder]) -> DataFrame:
    """Add a hash prefix column for each ordering that does not already have one."""
    missing = [order for order in orders if order.lead not in df.columns]
    if len(missing) >= HASH_PREFIX_COUNT_THRESHOLD:
        udf_cols = (
            md5_prefix_as_int(
                order.prefix, col(quoted(order.id_column)), _HASH_PREFIX_DIGITS
            )
            for order in missing
        )
        return df.withColumns(
            {
                order.lead: column
                for order, column in zip(missing, udf_cols, strict=True)
            }
        )
    exprs = [
        f"int(conv(left({order.digest_sql}, {_HASH_PREFIX_DIGITS}), 16, 10)) AS {order.lead}"
        for order in missing
    ]
    return df.selectExpr("*", *exprs) if exprs else df


def drop_hash_prefixes(df: DataFrame) -> DataFrame:
    return df.drop(
        *(name for name in df.columns if name.startswith(_HASH_PREFIX_COLUMN_PREFIX))
    )


def draw(
    df: DataFrame,
    strata: Strata,
    orders: Sequence[RandomOrder],
    quotas: Sequence[Quota],
) -> list[str]:
    """Return one SQL expression per ordering that counts how many quotas a row's rank exceeds.

    With a single quota, 0 means the row is sampled. With increasing quotas, the count is the row's slice index.
    ``df`` must have a finite target and the hash prefix columns, and all orderings must share an id column. A single
    scan handles all orderings and quotas.
    """
    if not strata.sizes:
        return ["0" for _ in orders]
    ranks = {
        (stratum, quota(n))
        for stratum, n in enumerate(strata.sizes)
        for quota in quotas
        if quota(n) > 0
    }
    cutoffs = _hashes_at_ranks(df, strata, orders, ranks)

    def exceeds_quota_sql(order: RandomOrder, quota: Quota) -> str:
        # The empty string sorts before every hash, so a quota of zero selects no rows.
        max_hashes = [
            cutoffs.get((order.prefix, stratum, quota(n)), "")
            for stratum, n in enumerate(strata.sizes)
        ]
        hash_prefixes = [
            _parse_hash_prefix(digest)
            for digest, n in zip(max_hashes, strata.sizes)
            if n
        ]
        exceeds_cutoff = f"{order.digest_sql} > array({', '.join(map(text, max_hashes))})[{strata.number_sql}]"
        return f"int({order.lead} > {max(hash_prefixes)} OR {order.lead} >= {min(hash_prefixes)} AND {exceeds_cutoff})"

    return [
        f"({' + '.join(exceeds_quota_sql(order, quota) for quota in quotas)})"
        for order in orders
    ]


def _parse_hash_prefix(digest: str) -> int:
    return int(digest[:_HASH_PREFIX_DIGITS] or "0", 16)


def _hash_bounds_sql(rank: int, n: int, num_stddevs: float) -> str:
    """Build a SQL struct of the expected bounds on the ``rank``-th smallest of ``n`` hashes, and their prefixes."""
    centre = rank / (n + 1)
    margin = num_stddevs * (math.sqrt(centre * (1 - centre) / n) + 1 / n)
    fields = [f"{rank}L AS rank"]
    for name, quantile in (("lowest", centre - margin), ("highest", centre + margin)):
        digest = f"{min(max(int(quantile * _HASH_SPACE_SIZE), 0), _HASH_SPACE_SIZE - 1):032x}"
        fields += [
            f"{text(digest)} AS {name}",
            f"{_parse_hash_prefix(digest)} AS {name}_lead",
        ]
    return f"struct({', '.join(fields)})"


def _stratum_hash_bounds_sql(
    strata: Strata, ranks: set[tuple[int, int]], num_stddevs: float
) -> str:
    """Build a SQL array of the hash bounds for every requested rank in a row's stratum."""
    bounds_by_stratum: list[list[str]] = [[] for _ in strata.sizes]
    for stratum, rank in sorted(ranks):
        bounds_by_stratum[stratum].append(
            _hash_bounds_sql(rank, strata.sizes[stratum], num_stddevs)
        )
    stratum_arrays = (f"array({', '.join(bounds)})" for bounds in bounds_by_stratum)
    return f"array({', '.join(stratum_arrays)})[stratum]"


def _hashes_at_ranks(
    df: DataFrame,
    strata: Strata,
    orders: Sequence[RandomOrder],
    ranks: set[tuple[int, int]],
) -> dict[tuple[str, int, int], str]:
    """Find the hash at each requested 1-based rank, keyed by ``(order.prefix, stratum, rank)``."""
    structs = ", ".join(
        f"struct({text(order.prefix)} AS prefix, {order.lead} AS lead)"
        for order in orders
    )
    row_id = quoted(orders[0].id_column)
    exploded_df = df.selectExpr(
        f"{row_id} AS id",
        f"{strata.number_sql} AS stratum",
        f"inline(array({structs}))",
    )
    group_keys = ["prefix", "stratum", "rank"]
    cutoffs: dict[tuple[str, int, int], str] = {}
    num_stddevs = WINDOW_DEVIATIONS
    while ranks:
        # Rows below the search window are aggregated into a single count under a null hash, which sorts first.
        counts_df = (
            exploded_df.selectExpr(
                "*", f"inline({_stratum_hash_bounds_sql(strata, ranks, num_stddevs)})"
            )
            .filter("lead <= highest_lead")
            .withColumn(
                "digest",
                expr("if(lead < lowest_lead, '', md5(concat(prefix, string(id))))"),
            )
            .filter("digest <= highest")
            .groupBy(*group_keys, expr("if(digest >= lowest, digest, NULL) AS digest"))
            .count()
            .withColumn(
                "reached",
                F.sum("count").over(Window.partitionBy(*group_keys).orderBy("digest")),
            )
        )
        matches_df = counts_df.filter(
            "digest IS NOT NULL AND reached - count < rank AND rank <= reached"
        )
        for row in matches_df.collect():
            if row.reached != row.rank:
                raise ValueError(
                    f"Some {orders[0].id_column} is repeated, so no exact share can be drawn."
                )
            cutoffs[row.prefix, row.stratum, row.rank] = row.digest
        ranks = {
            key
            for key in ranks
            if any((order.prefix, *key) not in cutoffs for order in orders)
        }
        if ranks and num_stddevs >= max(strata.sizes):
            raise ValueError(
                f"Some {orders[0].id_column} is null, or the table changed while it was being sampled."
            )
        num_stddevs *= 4
    return cutoffs


def _slice(
    df: DataFrame, target: str, order: RandomOrder, quotas: Sequence[Quota]
) -> DataFrame:
    """Filter to rows with a finite target and add ``_stratum`` and ``_slice``, the slice index from ``draw``."""
    df = with_hash_prefixes(df.filter(is_finite(target)), [order])
    strata = Strata.of(df, target)
    (slice_sql,) = draw(df, strata, [order], quotas)
    return df.selectExpr(
        "*", f"{strata.number_sql} AS _stratum", f"{slice_sql} AS _slice"
    )


def stratified_sample(
    df: DataFrame,
    target: str,
    id_column: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    label: str = "sample",
) -> DataFrame:
    """Filter to rows with a finite target and add ``stratum`` and ``picked``.

    ``picked`` is true for ``ceil(n * fraction)`` of the n rows in each stratum.
    """
    sliced_df = _slice(
        df, target, RandomOrder(id_column, seed, label), [share_rounded_up(fraction)]
    )
    return sliced_df.selectExpr(
        *map(quoted, df.columns), "_stratum AS stratum", "_slice = 0 AS picked"
    )


def assign_folds(
    df: DataFrame,
    target: str,
    id_column: str,
    n_folds: int,
    seed: int = DEFAULT_SEED,
    label: str = "fold",
) -> DataFrame:
    """Filter to rows with a finite target and add a stratified cross-validation ``fold``.

    The i-th of a stratum's n rows is assigned to fold ``ceil(n_folds * i / n)``.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    quotas = [lambda n, fold=fold: n * fold // n_folds for fold in range(1, n_folds)]
    sliced_df = _slice(df, target, RandomOrder(id_column, seed, label), quotas)
    return sliced_df.selectExpr(*map(quoted, df.columns), "_slice + 1 AS fold")


def assign_nested_samples(
    df: DataFrame,
    target: str,
    id_column: str,
    fractions: Sequence[float | Fraction],
    seed: int = DEFAULT_SEED,
    label: str = "curve",
) -> DataFrame:
    """Filter to rows with a finite target and add ``first_sample``.

    ``first_sample`` is the index in ``fractions`` of the smallest sample that contains the row.
    """
    if list(fractions) != sorted(fractions):
        raise ValueError("Nested samples need rising fractions.")
    sliced_df = _slice(
        df,
        target,
        RandomOrder(id_column, seed, label),
        [*map(share_rounded_up, fractions)],
    )
    return sliced_df.selectExpr(*map(quoted, df.columns), "_slice AS first_sample")
