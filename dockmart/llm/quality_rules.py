"""Quality filters with adaptive thresholds per language and source.

Signal distributions vary by group: German has longer words than English, and a programming forum has more symbols
than a newspaper. Each signal is therefore sketched per language and source, and a document is rejected if it falls
far outside its group's interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a clean group.

Only built-in Spark functions are used. Evaluating the rules scans the texts once and does not shuffle them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from dockmart.llm.columns import row_key, row_struct, text_or_empty
from dockmart.llm.quantiles import quantiles, sketch
from dockmart.llm.text_counts import COUNT_FIELDS, text_counts
from dockmart.operators.joins import lookup_join
from dockmart.storage.workspace import materialize

GROUP_KEY = ["lang", "source"]

# Fixed thresholds for the base rules, which apply to every group.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


@dataclass(frozen=True)
class Rule:
    """A quality signal, defined as the ratio ``count / per``, and its tolerance.

    ``slack`` is added to the group's IQR-based margin, because many signals have an IQR of zero in clean text.
    """

    name: str
    count: str
    per: str
    slack: float
    both_ways: bool = False

    def signal(self) -> Column:
        """Compute the signal from the count columns. The result is null for a text without words."""
        return try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", slack=1.5, both_ways=True),
    Rule("symbols", "n_symbols", "word_chars", slack=0.03),
    Rule("capitals", "n_capitals", "word_chars", slack=0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", slack=0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", slack=0.4),
)


@dataclass(frozen=True)
class QualityRules:
    """An outlier filter with thresholds ``reach`` IQRs, plus the rule's slack, beyond the quartiles.

    A group with fewer than ``min_texts`` texts falls back to the merged sketches of its language, and
    then to those of the whole corpus if the language also has too few.
    """

    rules: Sequence[Rule] = RULES
    reach: float = 3.0
    min_texts: int = 100

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return the counts, ``base_failed``, ``kept`` and ``failed_rules`` names for each row of ``docs``.

        Texts that fail the base rules skip the adaptive rules. Null or empty texts have zero counts and fail the
        base rules; long texts are not truncated. A null language or source is a regular group value. The id does not
        affect the result and may be null or duplicated. Duplicate rows get the same result, thresholds are
        inclusive, and empty input produces empty output.
        """
        raw_counts = docs.select(
            row_key(*GROUP_KEY),
            *(col(name).cast("string") for name in GROUP_KEY),
            inline(array(text_counts(text_or_empty()))),
        )
        counts = materialize(raw_counts, "text-counts")
        joined_df = lookup_join(
            counts, self.thresholds(self.sketches(counts)), GROUP_KEY, nulls_match=True
        )
        violations = (
            when(~_fails_base_rules() & _violates_rule(rule), rule.name)
            for rule in self.rules
        )
        failed_rules = array_compact(array(*violations))
        return joined_df.select(
            "row_key.doc_id",
            *COUNT_FIELDS,
            _fails_base_rules().alias("base_failed"),
            (~_fails_base_rules() & (size(failed_rules) == 0)).alias("kept"),
            failed_rules.alias("failed_rules"),
            "row_key",
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass every rule, with all columns. Shuffles the documents once."""
        rejected_keys = (
            self.verdicts(docs).filter(~col("kept")).select("row_key").distinct()
        )
        keyed_df = docs.select(row_key(*GROUP_KEY), row_struct())
        return lookup_join(
            keyed_df, rejected_keys.hint("shuffle_hash"), ["row_key"], "left_anti"
        ).select("row.*")

    def sketches(self, counts: DataFrame) -> DataFrame:
        """Build a quantile sketch per language, source and ``rule`` from the texts that pass the base rules.

        Texts are deduplicated first, so a heavily duplicated page cannot skew its group's distribution.
        """
        texts = (
            counts.filter(~_fails_base_rules())
            .select("row_key.content", *GROUP_KEY, *COUNT_FIELDS)
            .distinct()
        )
        signals = texts.unpivot(
            GROUP_KEY,
            [rule.signal().alias(rule.name) for rule in self.rules],
            "rule",
            "signal",
        )
        return materialize(
            sketch(signals, [*GROUP_KEY, "rule"], "signal"), "signal-sketches"
        )

    def thresholds(self, sketches: DataFrame) -> DataFrame:
        """Compute ``limits`` per language and source: a map from rule name to ``low`` and ``high`` thresholds."""

        def compute_quartiles(key: list[str], name: str) -> DataFrame:
            quartiles_df = quantiles(sketches, key, {"lower": 0.25, "upper": 0.75})
            return quartiles_df.select(*key, struct("n", "lower", "upper").alias(name))

        stats = compute_quartiles([*GROUP_KEY, "rule"], "own")
        for key, name in ((["lang", "rule"], "language"), (["rule"], "corpus")):
            stats = lookup_join(
                stats, compute_quartiles(key, name), key, nulls_match=True
            )
        candidates = (
            when(col(name)["n"] >= self.min_texts, col(name))
            for name in ("own", "language")
        )
        quartiles = coalesce(*candidates, "corpus")
        slack_map = create_map(
            *(
                lit(item)
                for rule in self.rules
                for item in (rule.name, float(rule.slack))
            )
        )
        margin = (
            self.reach * (quartiles["upper"] - quartiles["lower"])
            + slack_map[col("rule")]
        )
        limit = struct(
            (quartiles["lower"] - margin).alias("low"),
            (quartiles["upper"] + margin).alias("high"),
        )
        return stats.groupBy(*GROUP_KEY).agg(
            map_from_entries(collect_list(struct("rule", limit))).alias("limits")
        )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _violates_rule(rule: Rule) -> Column:
    limit = col("limits")[rule.name]
    too_high = rule.signal() > limit["high"]
    return too_high | (rule.signal() < limit["low"]) if rule.both_ways else too_high
