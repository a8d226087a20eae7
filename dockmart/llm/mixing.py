"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies in the mix. Of all rates that meet every source's
target word count, these are the closest, in relative entropy, to sampling each document once. They have the form
``min(cap, exp(tilt * size))``, where a source's tilt is the Lagrange multiplier of its target. The tilts
minimise the convex dual using Newton's method, with Spark aggregating the gradient and Hessian over the corpus.
The rates are then rounded to integer copy counts.

Only built-in Spark functions are used. A plan holds a few numbers per weighted source, which bounds the size of
everything that is collected or broadcast. Applying a plan requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    from_json,
    get,
    inline,
    least,
    lit,
    ln,
    log1p,
    pmod,
    regexp_count,
    signum,
    struct,
    when,
    xxhash64,
)

from dockmart.functions.choices import any_of
from dockmart.llm.columns import WORD_PATTERN, document_id, row_struct, text_or_empty
from dockmart.storage.workspace import materialize, staged

Source = str | None

# Newton's method stops once every source is within this relative tolerance of its target.
TOLERANCE, MAX_STEPS = 1e-6, 100

# The maximum number of sampling passes used for rounding, and the number of priority bins per factor of e.
DRAWS, PRIORITY_BINS = 4, 256

_PLAN_SCHEMA = "source string, source_size long, target double, tilt double, draws array<struct<priority: long, size: long>>"


@dataclass(frozen=True)
class SamplingPass:
    """Inclusive upper bounds on the ``priority`` and ``size`` of the documents selected in one sampling pass."""

    priority: int
    size: int


@dataclass(frozen=True)
class SourcePlan:
    """Parameters for resampling one source from ``source_size`` words to ``target`` words."""

    source: Source
    source_size: int
    target: float
    tilt: float = 0.0
    draws: tuple[SamplingPass, ...] = ()


def document_sizes(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized to shared storage."""
    return materialize(docs_df.select(*_document_size_columns()), "document-sizes")


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over ``max_repeats`` times a source's size."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (source for source in sizes if weights[source] > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = float(
            min(
                budget * weights[source] / remaining_weight, max_repeats * sizes[source]
            )
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


@dataclass(frozen=True)
class Mix:
    """A mixing plan, populated by :meth:`fit`. No document is sampled more than ``max_repeats`` times.

    The tilt multiplies ``size ** length_power``. At 1 the entropy is over documents: as few as possible are
    affected, so long ones are the first to be dropped or repeated. At 0 it is over words, and all documents of a
    source have the same sampling rate.
    """

    max_repeats: int = 3
    length_power: float = 1.0
    seed: int = 0
    sources: Sequence[SourcePlan] = ()

    def fit(
        self, sizes_df: DataFrame, weights: Mapping[Source, float], share: float = 1.0
    ) -> Mix:
        """Plan a mix of ``share`` times the weighted sources' word count, from the output of :func:`document_sizes`.

        The ``None`` key sets the weight of the null source. Sources without a weight are excluded from the mix.
        """
        if share < 0 or min(weights.values(), default=0) < 0:
            raise ValueError("weights and share must not be negative")
        word_counts_df = (
            sizes_df.filter(col("size") > 0)
            .groupBy("source", "size")
            .agg(F.sum("size").alias("words"))
        )
        with staged(word_counts_df.hint("rebalance")) as histogram_df:
            initial_plan = replace(
                self, sources=[SourcePlan(source, 0, 0.0) for source in weights]
            )
            source_sums = initial_plan._sums(histogram_df, col("words"))
            totals = {
                source: int(source_sums[source][0])
                for source in weights
                if source in source_sums
            }
            targets = capped_targets(
                totals, weights, share * sum(totals.values()), self.max_repeats
            )
            target_plan = replace(
                self,
                sources=[
                    SourcePlan(source, totals[source], targets[source])
                    for source in totals
                ],
            )
            return target_plan._balanced(histogram_df)._rounded(histogram_df, sizes_df)

    def copies(self, sizes_df: DataFrame) -> DataFrame:
        """Add the per-source ``source_size`` and ``target`` columns and the per-row ``rate`` and ``copies``.

        ``copies`` is the rate rounded up or down using a hash of id, size and seed, so it is deterministic.
        Duplicate rows are all counted and get the same copy count, as do null-id rows with the same source and
        size. Null or empty texts get zero copies, and long texts are not truncated. Empty input gives empty output.
        """
        rates_df = self._rated(sizes_df, "left")
        n_copies = _round_rate_towards_one() + when(
            self._picked(), signum("tilt").cast("long")
        ).otherwise(0)
        copies_df = rates_df.select(
            *sizes_df.columns, "source_size", "target", "rate", n_copies.alias("copies")
        )
        return copies_df.fillna(0, ["source_size", "target", "rate", "copies"])

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Repeat each row of ``docs_df``, with all its columns, the number of times given by :meth:`copies`."""
        copies_df = self.copies(docs_df.select(*_document_size_columns(), row_struct()))
        exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
        return copies_df.select("row", exploded_copies).select("row.*")

    def _rated(self, df: DataFrame, how: str = "inner") -> DataFrame:
        plan_array = from_json(
            lit(json.dumps([asdict(plan) for plan in self.sources])),
            f"array<struct<{_PLAN_SCHEMA}>>",
        )
        plans_df = (
            df.sparkSession.range(0, 1, 1, 1)
            .select(inline(plan_array))
            .withColumnRenamed("source", "planned")
        )
        joined_df = df.join(
            broadcast(plans_df), col("source").eqNullSafe(col("planned")), how
        )
        has_rate = (col("size") > 0) & col("tilt").isNotNull()
        return joined_df.withColumn(
            "rate",
            when(has_rate, least(self._uncapped(), lit(float(self.max_repeats)))),
        )

    def _lever(self) -> Column:
        return F.pow("size", lit(self.length_power))

    def _uncapped(self) -> Column:
        return exp(col("tilt") * self._lever())

    def _sums(
        self, histogram_df: DataFrame, *exprs: Column
    ) -> dict[Source, list[float]]:
        """Sum each expression by source, using decimals so that the result does not depend on row order."""
        sums_df = (
            self._rated(histogram_df)
            .groupBy("source")
            .agg(*(F.sum(expr.cast("decimal(38, 9)")) for expr in exprs))
        )
        return {
            source: [float(total) for total in totals]
            for source, *totals in sums_df.collect()
        }

    def _balanced(self, histogram_df: DataFrame) -> Mix:
        """Solve for the tilts. Sources are disjoint, so the Hessian is diagonal and one job updates them all."""
        searches = {
            plan.source: _TiltSearch.begin(plan, self.max_repeats)
            for plan in self.sources
        }
        expected_words = col("words") * col("rate")
        derivative = when(
            self._uncapped() <= self.max_repeats, expected_words * self._lever()
        ).otherwise(0.0)
        for _ in range(MAX_STEPS):
            mix_plan = replace(
                self,
                sources=[
                    replace(plan, tilt=searches[plan.source].tilt)
                    for plan in self.sources
                ],
            )
            source_sums = mix_plan._sums(histogram_df, expected_words, derivative)
            next_searches = {
                source: search.step(*source_sums[source])
                for source, search in searches.items()
            }
            if next_searches == searches:
                return mix_plan
            searches = next_searches
        raise ArithmeticError(f"the rates did not converge in {MAX_STEPS} steps")

    def _rounded(self, histogram_df: DataFrame, sizes_df: DataFrame) -> Mix:
        """Round all rates towards one, then sample documents to round the other way to close the gap to the target.

        Each pass selects in priority order and stops before the first document that would overshoot. The next pass
        fills the remaining gap from documents that still fit. The last pass may overshoot if that gets closer.
        """
        rounded_sums = self._sums(
            histogram_df, col("words") * _round_rate_towards_one()
        )
        gaps = {
            plan.source: round(abs(plan.target - rounded_sums[plan.source][0]))
            for plan in self.sources
        }
        mix_plan = self
        for pass_index in range(DRAWS):
            if max(gaps.values(), default=0) > 0:
                mix_plan, gaps = mix_plan._with_draw(
                    sizes_df, gaps, overshoot=pass_index == DRAWS - 1
                )
        return mix_plan

    def _with_draw(
        self, sizes_df: DataFrame, gaps: dict[Source, int], overshoot: bool
    ) -> tuple[Mix, dict[Source, int]]:
        """Add a sampling pass. Sizes are aggregated by priority bin before ranking to avoid sorting a large source."""
        pass_index = len(self.sources[0].draws)
        gap_multiplier = 2 if overshoot else 1
        gap_plan = replace(
            self,
            sources=[replace(plan, target=gaps[plan.source]) for plan in self.sources],
        )
        rates_df = gap_plan._rated(sizes_df).withColumnRenamed("target", "gap")
        gap = col("gap")
        cumulative_words = col("filled")
        candidates_df = rates_df.filter(
            (col("size") <= gap_multiplier * gap) & ~self._picked()
        )
        bins_df = candidates_df.groupBy(
            "source", "gap", self._priority(pass_index).alias("priority")
        ).agg(F.sum("size").alias("n"))
        ranked_df = bins_df.dropna(subset="priority").withColumn(
            "filled", F.sum("n").over(Window.partitionBy("source").orderBy("priority"))
        )
        best_cutoff = F.min(struct(F.abs(gap - cumulative_words), "priority", "filled"))
        cutoffs = dict(
            ranked_df.filter(cumulative_words <= gap_multiplier * gap)
            .groupBy("source")
            .agg(best_cutoff)
            .collect()
        )

        plans, remaining_gaps = [], {}
        for plan in self.sources:
            cutoff = cutoffs.get(plan.source)
            sampling_pass = (
                SamplingPass(cutoff.priority, gap_multiplier * gaps[plan.source])
                if cutoff
                else SamplingPass(0, 0)
            )
            plans.append(replace(plan, draws=(*plan.draws, sampling_pass)))
            remaining_gaps[plan.source] = gaps[plan.source] - (
                cutoff.filled if cutoff else 0
            )
        return replace(self, sources=plans), remaining_gaps

    def _priority(self, pass_index: int) -> Column:
        """Return the Pareto sampling priority (Rosén, 1997), or null for an integer rate. Selecting by priority
        rounds a document up with a probability close to the fractional part of its rate.
        """
        uniform_hash = (
            pmod(
                xxhash64("doc_id", "size", lit(self.seed), lit(pass_index)), lit(2**52)
            )
            + 0.5
        ) / 2**52
        return floor(
            PRIORITY_BINS
            * (_log_odds(uniform_hash) - signum("tilt") * _log_odds(col("rate") % 1))
        )

    def _picked(self) -> Column:
        def is_selected_in_pass(pass_index: int) -> Column:
            sampling_pass = get("draws", pass_index)
            return (col("size") <= sampling_pass["size"]) & (
                self._priority(pass_index) <= sampling_pass["priority"]
            )

        return coalesce(
            any_of(is_selected_in_pass(pass_index) for pass_index in range(DRAWS)),
            lit(False),
        )


@dataclass(frozen=True)
class _TiltSearch:
    """State of Newton's method for one source's ``tilt``, bracketed by ``low`` and ``high``."""

    target: float
    tilt: float
    low: float
    high: float

    @classmethod
    def begin(cls, plan: SourcePlan, max_repeats: int) -> _TiltSearch:
        """Start at zero tilt, or fix the tilt at an extreme value if the target is zero or reaches the cap."""
        ratio = plan.target / plan.source_size
        if 0 < ratio < max_repeats:
            return cls(
                plan.target,
                0.0,
                min(0.0, 2 * math.log(ratio)),
                max(0.0, 2 * math.log(ratio)),
            )
        extreme_tilt = 1000.0 if ratio else -1000.0
        return cls(plan.target, extreme_tilt, extreme_tilt, extreme_tilt)

    def step(self, expected_words: float, derivative: float) -> _TiltSearch:
        """Take a Newton step on ``log(expected_words)``, which is nearly linear. Bisect if it leaves the bracket."""
        if abs(expected_words - self.target) <= TOLERANCE * max(self.target, 1):
            return self
        low, high = (
            (self.tilt, self.high)
            if expected_words < self.target
            else (self.low, self.tilt)
        )
        tilt = (
            self.tilt
            + math.log(self.target / expected_words) * expected_words / derivative
            if expected_words and derivative
            else math.nan
        )
        return _TiltSearch(
            self.target, tilt if low < tilt < high else (low + high) / 2, low, high
        )


def _document_size_columns() -> list[Column]:
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return [document_id(), col("source").cast("string"), word_count]


def _round_rate_towards_one() -> Column:
    return when(col("tilt") < 0, ceil("rate")).otherwise(floor("rate"))


def _log_odds(probability: Column) -> Column:
    return ln(probability) - log1p(-probability)
