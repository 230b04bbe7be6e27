"""Holdout splits in which every held-out key value also occurs in the training set.

A stratified sample is drawn first. A sampled row is held out only if each of its key values occurs in the unsampled
rows. Otherwise it is moved back to the training set, where it does not count as coverage for other rows, and no
replacement is drawn. A model fitted on the training set can therefore score every held-out row.

A split is defined by an expression over each row's hash and a small lookup table of uncovered key values, so the rows
are not copied. Only a three-way split stages them, once, with the hash prefixes for all subsequent draws.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, when

from effectframe.functions.features import with_columns_computed_once, is_finite
from effectframe.functions.sql_text import double, quoted
from effectframe.operators.grouping import build_aggregate_lookups
from effectframe.operators.joins import join_lookups, mark_row_id
from effectframe.operators.quantiles import Bin
from effectframe.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    RandomOrder,
    Strata,
    draw,
    share_rounded_up,
    with_hash_prefixes,
    drop_hash_prefixes,
)
from effectframe.storage.scratch import stage

# Number of holdouts used to tune penalties.
DEFAULT_REPEATS = 5

# Each draw uses one bit of a BIGINT bitmask.
MAX_DRAWS = 63

# Above this many bins, counting them during a write costs more than a separate histogram scan.
MAX_INLINE_BINS = 24


@dataclass(frozen=True)
class SplitRule:
    """Split configuration: stratification target, row id, keys that must stay covered, sample fraction and seed."""

    target: str
    id_column: str
    keys: tuple[str, ...]
    fraction: float = DEFAULT_FRACTION
    seed: int = DEFAULT_SEED

    def orders(self, labels: Sequence[str]) -> list[RandomOrder]:
        return [RandomOrder(self.id_column, self.seed, label) for label in labels]


@dataclass(frozen=True)
class HoldOuts:
    """Independent holdouts of one table, stored as per-row flags rather than as copies.

    ``rows`` has the input columns, ``stratum``, and the bitmasks ``picked_in`` and ``held_in``, with one bit per draw.
    ``centre`` is a typical value of the target, and ``histogram`` is its distribution.
    """

    rows: DataFrame
    n_draws: int
    centre: float = 0.0
    histogram: tuple[Bin, ...] = ()

    def picked(self, draw_index: int = 0) -> Column:
        return F.expr(f"getbit(picked_in, {draw_index}) = 1")

    def held(self, draw_index: int = 0) -> Column:
        return F.expr(f"getbit(held_in, {draw_index}) = 1")


def draw_holdouts(
    df: DataFrame,
    rule: SplitRule,
    labels: Sequence[str],
    among: str = "true",
    reused: bool = False,
    histogram: Sequence[Bin] | None = None,
) -> HoldOuts:
    """Draw one holdout per label from the rows with a finite target, in three scans for any number of labels.

    :param among: SQL predicate that selects the eligible rows. Other rows are kept but never sampled.
    :param reused: whether the result will be read more than once.
    :param histogram: precomputed target histogram of the eligible rows, if available. Saves one scan.
    """
    if not 1 <= len(set(labels)) == len(labels) <= MAX_DRAWS:
        raise ValueError(f"Give between 1 and {MAX_DRAWS} distinct labels.")
    orders = rule.orders(labels)
    df = with_hash_prefixes(df.filter(is_finite(rule.target)), orders)
    strata = Strata.of(df.filter(among), rule.target, histogram)
    slice_exprs = draw(
        df.filter(among), strata, orders, [share_rounded_up(rule.fraction)]
    )
    picked_in = " + ".join(
        f"if({among} AND {expr} = 0, {1 << bit}L, 0L)"
        for bit, expr in enumerate(slice_exprs)
    )
    sampled_df = with_columns_computed_once(
        df.drop("picked_in"), picked_in=F.expr(picked_in)
    )
    sampled_df = sampled_df.withColumn("stratum", F.expr(strata.number_sql)).drop(
        *(order.lead for order in orders)
    )

    # A key value is orphaned in any draw that sampled all of its rows. This is rare, so the lookup tables are small.
    lookups = build_aggregate_lookups(
        sampled_df.filter(among),
        rule.keys,
        bit_and("picked_in"),
        "_orphaned",
        "_orphaned != 0",
    )
    orphans = {name: lookup for name, lookup in lookups.items() if lookup.table.n_rows}
    is_picked = col("picked_in") != 0
    row_id = (rule.id_column,)
    joined_df = join_lookups(
        sampled_df,
        *orphans.values(),
        only=is_picked,
        reused=reused,
        spread_by=row_id,
        listed_once=True,
    )
    held_in = " & ".join(["picked_in", *(f"~coalesce({name}, 0)" for name in orphans)])
    flagged_df = joined_df.withColumn("held_in", F.expr(held_in)).drop(*orphans)
    return HoldOuts(
        flagged_df, len(labels), min(strata.upper_ends, default=0.0), strata.histogram
    )


def split_two_ways(
    df: DataFrame, rule: SplitRule, held: str = "validation", train_label: str = "dev"
) -> DataFrame:
    """Add ``stratum``, ``picked`` and ``split`` (``held`` or ``train_label``). ``held`` also labels the draw."""
    holdouts = draw_holdouts(df, rule, [held])
    split_columns = {
        "picked": holdouts.picked(),
        "split": when(holdouts.held(), held).otherwise(train_label),
    }
    return holdouts.rows.withColumns(split_columns).drop("picked_in", "held_in")


def split_three_ways(
    df: DataFrame,
    rule: SplitRule,
    tuning_repeats: int = 0,
    stored: bool = False,
    histogram: Sequence[Bin] | None = None,
) -> DataFrame:
    """Add ``split``: 'validation' is held out from all rows, 'test' from the remainder, and the rest is 'train'.

    :param tuning_repeats: number of ``repeated_hold_outs`` draws to keep hash prefixes for, to avoid rehashing later.
    :param stored: whether ``df`` is a plain table scan. If so, it is staged after the validation draw together with
        that draw's result, so later scans do not repeat its joins.
    :param histogram: precomputed target histogram, if available. Saves one scan.
    """
    tuning_orders = rule.orders(_tuning_labels(tuning_repeats))
    later_orders = [*rule.orders(["test"]), *tuning_orders]
    if stored:
        holdouts = draw_holdouts(df, rule, ["validation"], histogram=histogram)
        flagged_df, dev_bins = _stage_with_remainder_histogram(
            holdouts, rule.target, later_orders
        )
    else:
        hashed_df = _stage_with_hash_prefixes(
            df, rule.target, [*rule.orders(["validation"]), *later_orders]
        )
        flagged_df = draw_holdouts(
            hashed_df, rule, ["validation"], reused=True, histogram=histogram
        ).rows
        dev_bins = None
    flagged_df = flagged_df.withColumnRenamed("held_in", "_validates")
    split_df = draw_holdouts(
        flagged_df,
        rule,
        ["test"],
        among="_validates = 0",
        reused=True,
        histogram=dev_bins,
    ).rows
    split_sql = "CASE WHEN _validates = 1 THEN 'validation' WHEN held_in = 1 THEN 'test' ELSE 'train' END AS split"
    columns = [
        quoted(name) for name in drop_hash_prefixes(df).columns if name != "split"
    ]
    return mark_row_id(
        split_df.selectExpr(
            *columns, *(order.lead for order in tuning_orders), split_sql
        ),
        rule.id_column,
    )


def stage_for_splits(df: DataFrame, rules: Sequence[SplitRule]) -> DataFrame:
    """Stage ``df`` once with the hash prefixes for every rule, so ``split_three_ways`` need not stage it again."""
    for rule in rules:
        df = with_hash_prefixes(df, rule.orders(["validation", "test"]))
    return stage(df).frame


def _stage_with_hash_prefixes(
    df: DataFrame, target: str, orders: Sequence[RandomOrder]
) -> DataFrame:
    """Stage ``df`` with the hash prefixes for ``orders``. If it already has them all, assume it is staged."""
    hash_prefix_columns = [order.lead for order in orders]
    if set(hash_prefix_columns) <= set(df.columns):
        return df.select(
            *map(quoted, drop_hash_prefixes(df).columns), *hash_prefix_columns
        )
    return stage(with_hash_prefixes(df.filter(is_finite(target)), orders)).frame


def _stage_with_remainder_histogram(
    holdouts: HoldOuts, target: str, later_orders: Sequence[RandomOrder]
) -> tuple[DataFrame, list[Bin] | None]:
    """Stage the rows with the hash prefixes for later draws.

    Also returns the target histogram of the rows that are not held out, or None if it is empty or has too many bins.
    """
    bins = holdouts.histogram if len(holdouts.histogram) <= MAX_INLINE_BINS else ()
    count_exprs = _bin_count_aggregates(target, bins, among="held_in = 0")
    staged = stage(
        with_hash_prefixes(holdouts.rows.drop("picked_in", "stratum"), later_orders),
        count_exprs,
    )
    dev_bins = [
        bin_._replace(n=n)
        for bin_, name in zip(bins, count_exprs, strict=True)
        if (n := staged.totals[name])
    ]
    return staged.frame, dev_bins or None


def _bin_count_aggregates(
    target: str, bins: Sequence[Bin], among: str = "true"
) -> dict[str, str]:
    """Build named SQL aggregates that count the rows matching the predicate ``among`` in each target bin."""
    value = f"double({quoted(target)})"
    return {
        f"bin_{index}": f"count_if({value} BETWEEN {double(bin_.lowest)} AND {double(bin_.highest)} AND {among})"
        for index, bin_ in enumerate(bins)
    }


def repeated_hold_outs(
    df: DataFrame,
    rule: SplitRule,
    repeats: int = DEFAULT_REPEATS,
    histogram: Sequence[Bin] | None = None,
) -> HoldOuts:
    """Draw the tuning holdouts, labelled 'tune1', 'tune2' and so on. They are independent, so they may overlap.

    Tuning reads the rows many times, so if any hash prefixes are missing, ``df`` is first staged with them.

    :param histogram: precomputed target histogram, if available. Saves one scan.
    """
    labels = _tuning_labels(repeats)
    if any(order.lead not in df.columns for order in rule.orders(labels)):
        df = stage(
            with_hash_prefixes(df.filter(is_finite(rule.target)), rule.orders(labels))
        ).frame
    return draw_holdouts(df, rule, labels, histogram=histogram)


def _tuning_labels(repeats: int) -> list[str]:
    return [f"tune{repeat}" for repeat in range(1, repeats + 1)]


@dataclass(frozen=True)
class ThreeWaySplit:
    """Views over the output of ``split_three_ways``. ``with_held_out_staged`` populates the optional fields."""

    rows: DataFrame
    held_out: DataFrame | None = None
    train_histogram: Sequence[Bin] | None = None

    def with_held_out_staged(
        self, target: str, histogram: Sequence[Bin]
    ) -> ThreeWaySplit:
        """Return this split with the test and validation rows staged, so that scoring them reads no training rows.

        :param histogram: target histogram of all rows. If it has few bins, the training histogram is derived by
            subtracting the staged rows, which saves tuning at least as many scans as staging costs.
        """
        bins = histogram if len(histogram) <= MAX_INLINE_BINS else ()
        counts = _bin_count_aggregates(target, bins)
        staged = stage(drop_hash_prefixes(self.rows.filter("split != 'train'")), counts)
        train_bins = (
            bin_._replace(n=bin_.n - staged.totals[name])
            for bin_, name in zip(bins, counts, strict=True)
        )
        return ThreeWaySplit(
            self.rows, staged.frame, [bin_ for bin_ in train_bins if bin_.n] or None
        )

    def _held(self, side: str) -> DataFrame:
        df = self.rows if self.held_out is None else self.held_out
        return drop_hash_prefixes(df.filter(col("split") == side))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self._held("test")

    @property
    def dev(self) -> DataFrame:
        """The train and test rows combined: all data available for fitting the final model."""
        return self.rows.filter("split != 'validation'")

    @property
    def validation(self) -> DataFrame:
        return self._held("validation")
