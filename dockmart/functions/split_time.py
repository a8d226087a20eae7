"""Parse dates and timestamps that the warehouse system stores as separate numeric columns."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from dockmart.functions.choices import all_of, any_of, classify
from dockmart.functions.periods import DayRange

_DATE_PARTS = ("cc", "yy", "mm", "dd")


@dataclass(frozen=True)
class SplitTime:
    """A date stored in ``<prefix>cc``, ``yy``, ``mm`` and ``dd``, plus ``hms`` for a timestamp (93005 is 09:30:05).

    An all-zero date marks a missing value. Invalid values produce null and never fail the job.
    """

    prefix: str

    def date_parts(self) -> list[Column]:
        """Return the raw century, year, month and day columns."""
        return [col(self.prefix + part) for part in _DATE_PARTS]

    def hms(self) -> Column:
        """Return the raw time-of-day column."""
        return col(self.prefix + "hms")

    def day(self) -> Column:
        """Return the date, or null if it is not a valid calendar date."""
        return expr(self._timestamp("0", "0", "0")).cast("date")

    def time(self) -> Column:
        """Return the timestamp, or null if the date or time of day is missing or invalid."""
        hms = self.prefix + "hms"
        ts_sql = self._timestamp(
            f"int({hms} div 10000)", f"int({hms} div 100 % 100)", f"{hms} % 100"
        )
        return expr(f"CASE WHEN {hms} >= 0 AND {hms} % 100 < 60 THEN {ts_sql} END")

    def status(self) -> Column:
        """Return 'VALID', or the reason code of the first failed validation check."""
        parts = self.date_parts()
        rules = {
            "NULL": any_of(part.isNull() for part in [*parts, self.hms()]),
            "NONE": all_of(part == 0 for part in parts),
            "BAD_DATE": self.day().isNull(),
            "BAD_TIME": self.time().isNull(),
        }
        return classify(rules, otherwise="VALID")

    def dated(self, df: DataFrame, date_range: DayRange | None = None) -> DataFrame:
        """Add a ``day`` column and keep rows with a valid date, restricted to ``date_range`` if given.

        The range filter uses the raw columns so that Parquet statistics can be used to skip files.
        """
        if date_range is not None:
            df = df.filter(
                self._on_or(operator.gt, date_range.first)
                & self._on_or(operator.lt, date_range.last)
            )
        return df.withColumn("day", self.day()).filter(col("day").isNotNull())

    def _timestamp(self, hour: str, minute: str, second: str) -> str:
        century, year, month, day = (self.prefix + part for part in _DATE_PARTS)
        ts_sql = f"try_make_timestamp_ntz({century} * 100 + {year}, {month}, {day}, {hour}, {minute}, {second})"
        return f"CASE WHEN {century} >= 1 AND {century} <= 99 AND {year} >= 0 AND {year} <= 99 THEN {ts_sql} END"

    def _on_or(self, compare: Callable[[Column, int], Column], bound: date) -> Column:
        bound_parts = [*divmod(bound.year, 100), bound.month, bound.day]
        condition = lit(True)
        for part, bound_part in reversed(list(zip(self.date_parts(), bound_parts))):
            condition = compare(part, bound_part) | ((part == bound_part) & condition)
        return condition
