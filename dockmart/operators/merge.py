"""SQL MERGE (upsert) as a DataFrame transformation, for table formats without row-level operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from dockmart.operators.joins import lookup_join


@dataclass(frozen=True)
class MergeRule:
    """Match and update rules for merging changes into a target table.

    Attributes:
        key: the merge key columns.
        keep: the columns that retain their target value on a match. All others are overwritten, even with null.
        newer_by: optional version columns. A matched row is updated only if the change has a higher version.
        nulls_match: whether key comparison is null-safe. If not, a row with a null in its key is always inserted.
    """

    key: Sequence[str]
    keep: Sequence[str] = ()
    newer_by: Sequence[str] = ()
    nulls_match: bool = False

    def meet(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join ``left`` to ``right`` on the merge key."""
        return lookup_join(left, right, self.key, how, nulls_match=self.nulls_match)


def merge_upsert(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert ``changes`` into ``target`` and return the merged result.

    Both must have the same columns and at most one row per matchable key. A full outer join would shuffle
    the whole target, so this uses an anti-join, which needs no shuffle when the changes are small enough to broadcast.
    """
    upserts = get_effective_changes(changes.select(*target.columns), target, rule)
    return rule.meet(target, upserts.select(*rule.key), "left_anti").union(upserts)


def get_effective_changes(
    changes: DataFrame, target: DataFrame, rule: MergeRule
) -> DataFrame:
    """Drop stale ``changes`` and carry over the ``rule.keep`` columns from matching target rows."""
    if not (rule.keep or rule.newer_by):
        return changes
    target_struct = struct(*dict.fromkeys([*rule.keep, *rule.newer_by])).alias(
        "_stored"
    )
    joined = rule.meet(changes, target.select(*rule.key, target_struct), "left")
    existing = col("_stored")
    if rule.newer_by:
        existing_version = struct(
            *(existing[name].alias(name) for name in rule.newer_by)
        )
        joined = joined.filter(
            existing.isNull() | (struct(*rule.newer_by) > existing_version)
        )
    preserved_cols = {
        name: when(existing.isNull(), col(name)).otherwise(existing[name])
        for name in rule.keep
    }
    return joined.withColumns(preserved_cols).drop("_stored")
