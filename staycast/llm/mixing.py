"""Resample sources to target weights using entropy balancing.

Each document gets a sampling rate: its expected number of copies in the mixture. Entropy balancing
minimizes the relative entropy to a uniform rate of 1, subject to per-source token targets and a
rate limit. The solution is ``min(limit, exp(tilt * size))``, where a source's tilt is the Lagrange
multiplier of its constraint, found by Newton's method on the convex dual.

Rates are then rounded to integer copy counts. Each row computes its count from a plan with a few
parameters per source, so texts are never shuffled and any number of sources is supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.draws import uniform
from staycast.llm.columns import restore_columns, stash_columns
from staycast.operators.lookup import lookup_join
from staycast.operators.ordering import with_running_totals, slice_by_order
from staycast.session import checkpointed

_STEPS_PER_JOB = 8
_MAX_JOBS = 20
_TOLERANCE = 1e-9
# With this tilt, exp(tilt * size) underflows to zero for any positive size.
_ZERO_RATE_TILT = -800.0
# Sentinel outside the [0, 1] priority range for integer rates, which are never rounded up.
_NEVER_SAMPLED_PRIORITY = 2.0


def count_words(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    word_count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(word_count, F.lit(0)).cast("bigint")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, nulls last."""
    order = [F.col("source").asc_nulls_last()]
    sources = (
        docs.select(F.col(source).alias("source"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    ranked = with_running_totals(slice_by_order(sources, order), [], order, ["one"])
    cycle_index = ((F.col("running_one") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def _working_columns(key: str, source: str, size: str) -> dict[str, Column]:
    # Wrap the source in a struct to make the join key null-safe.
    return {
        "key": F.col(key),
        "group": F.struct(F.col(source).alias("source")),
        "size": F.greatest(F.col(size).cast("bigint"), F.lit(0)),
    }


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the token budget by weight, iteratively redistributing capped sources' excess."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_copies
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= scale * weight
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), scale * weight)
            )
        scale = max(scale, (share * total_tokens - capped_tokens) / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    is_capped = (exponent >= math.log(max_copies)) & (F.col("size") > 0)
    return F.when(is_capped, float(max_copies)).otherwise(F.exp(exponent))


def _newton_step(state: DataFrame, max_copies: int) -> DataFrame:
    """Run one Newton step for all sources. Sources are disjoint, so the dual's Hessian is diagonal.

    ``low`` and ``high`` bracket the solution. Steps outside the bracket fall back to bisection.
    """
    rate = _sampling_rate(max_copies)
    tilt = F.col("tilt")
    by_source = Window.partitionBy("group")
    # A fixed summation order keeps floating-point rounding, and so the result, reproducible.
    window = by_source.orderBy("size").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_tokens = F.col("tokens") * rate
    with_derivatives = state.withColumns(
        {
            "gradient": F.sum(expected_tokens).over(window) - F.col("target"),
            "curvature": F.sum(
                F.when(rate < max_copies, expected_tokens * F.col("size"))
            ).over(window),
        }
    )
    gradient = F.col("gradient")
    converged = F.abs(gradient) <= _TOLERANCE * (F.col("target") + 1)
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    step = tilt - F.try_divide(gradient, "curvature")
    next_tilt = (
        F.when(converged, tilt)
        .when(step.between(low, high), step)
        .otherwise((low + high) / 2)
    )
    return with_derivatives.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
    )


def _solve_tilts(histogram: DataFrame, max_copies: int) -> DataFrame:
    """Compute ``(group, source_size, target, tilt)`` from one row per source and document size."""
    target = F.col("target")
    size = F.col("source_size")
    max_tilt = math.log(max_copies)
    initial_tilt = F.when(target <= 0, _ZERO_RATE_TILT).when(
        target >= size * max_copies, max_tilt
    )
    min_tilt = F.least(F.log(F.try_divide(target, size)), F.lit(0.0))
    # Start just below zero so that rates are not already capped when max_copies is 1.
    state = histogram.withColumns(
        {
            "tilt": initial_tilt.otherwise(-1e-15),
            "low": min_tilt,
            "high": F.lit(max_tilt),
        }
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            state = _newton_step(state, max_copies)
        state = checkpointed(state)
        if not state.filter(~F.col("solved")).count():
            return state.select("group", "source_size", "target", "tilt").distinct()
    raise RuntimeError("entropy balancing did not converge")


def _with_priority(docs: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Add the sampling rate and a Pareto sampling priority. Lower priorities round up first."""
    with_rates = docs.withColumns(
        {"rate": _sampling_rate(max_copies), "draw": uniform(["key"], seed, "mix")}
    )
    draw = F.col("draw")
    fraction = F.col("rate") - F.floor("rate")
    odds_num = draw * (1 - fraction)
    odds_denom = fraction * (1 - draw)
    priority = F.when(odds_denom > 0, odds_num / (odds_num + odds_denom)).otherwise(
        _NEVER_SAMPLED_PRIORITY
    )
    return with_rates.withColumn("priority", priority)


def _compute_priority_cutoffs(prioritised: DataFrame) -> DataFrame:
    """Find the round-up priority cutoff that brings each source closest to its token target."""
    token_totals = prioritised.groupBy("group", "target", "priority").agg(
        F.sum("size").alias("extra"),
        F.sum(F.floor("rate") * F.col("size")).alias("sure"),
    )
    sliced = slice_by_order(token_totals, ["group", "priority"])
    midpoint = F.col("total_sure") + F.col("running_extra") - F.col("extra") / 2
    return (
        with_running_totals(sliced, ["group"], ["priority"], ["extra", "sure"])
        .filter(
            (midpoint <= F.col("target"))
            & (F.col("priority") < _NEVER_SAMPLED_PRIORITY)
        )
        .groupBy("group")
        .agg(F.max("priority").alias("cutoff"))
    )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture that sets each document's copy count. ``plan`` has one row per source."""

    plan: DataFrame
    columns: tuple[str, str, str]
    max_copies: int
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        *,
        share: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
        key: str = "doc_id",
        source: str = "source",
        size: str = "size",
    ) -> "Mixture":
        """Fit a plan for ``share`` times the total tokens, split by ``(source, weight)`` rows.

        No document is sampled more than ``max_copies`` times, so a source's target is capped at
        that multiple of its size, and the excess is redistributed by weight. Each source ends
        within half a document of its target. ``docs`` is read twice, so checkpoint it if sizes are
        expensive to compute.

        Null is treated as a regular source. Sources without a positive weight get no tokens. Null
        sizes count as 0, and documents of size 0 are included once. Duplicate rows all count and
        are rounded together, as if they were one document. An empty input produces an empty plan.
        """
        if max_copies < 1 or share < 0:
            raise ValueError(
                "a mix needs max_copies of at least 1 and a share of at least 0"
            )
        working_cols = _working_columns(key, source, size)
        doc_sizes = docs.select(
            *(column.alias(name) for name, column in working_cols.items())
        )
        histogram = checkpointed(
            doc_sizes.groupBy("group", "size").agg(F.sum("size").alias("tokens"))
        )
        source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
            F.max("weight").alias("weight")
        )
        sources = checkpointed(
            histogram.groupBy("group")
            .agg(F.sum("tokens").alias("source_size"))
            .join(source_weights, "group", "left")
            .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        targets = _with_targets(sources, share, max_copies)
        tilts = checkpointed(
            _solve_tilts(lookup_join(histogram, targets, "group"), max_copies)
        )
        cutoffs = _compute_priority_cutoffs(
            _with_priority(lookup_join(doc_sizes, tilts, "group"), max_copies, seed)
        )
        plan = checkpointed(tilts.join(cutoffs, "group", "left"))
        return cls(plan, (key, source, size), max_copies, seed)

    def _decide(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        working_cols = _working_columns(*self.columns) | (
            {} if size is None else {"size": size}
        )
        with_plan = lookup_join(stash_columns(docs, **working_cols), self.plan, "group")
        extra_copy = F.when(F.col("priority") <= F.col("cutoff"), 1).otherwise(0)
        prioritised = _with_priority(with_plan, self.max_copies, self.seed)
        return prioritised.withColumn(
            "copies", (F.floor("rate") + extra_copy).cast("int")
        )

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``source_size``, ``target``, ``rate`` and ``copies`` columns."""
        return restore_columns(
            self._decide(docs), ["source_size", "target", "rate", "copies"]
        )

    def apply(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Resample ``docs``, emitting each row unchanged once per planned copy.

        Pass ``size`` to recompute the sizes used for fitting if ``docs`` has no size column.
        """
        exploded_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
        return restore_columns(
            self._decide(docs, size).withColumn("copy", exploded_copies)
        )
