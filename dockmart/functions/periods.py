"""Time ranges used as job parameters. Their bounds become literals, which allows predicate pushdown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from dockmart.functions.choices import all_of, any_of
from dockmart.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class ChangeWindow:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive). A disabled window matches every row."""

    start: datetime
    end: datetime
    enabled: bool = True

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends at {self.end}, before its start at {self.start}"
            )

    def holds(self, column: str) -> Column:
        """Return whether the timestamp in ``column`` is in the window. Nulls never match an enabled window."""
        if not self.enabled:
            return lit(True)
        ts = col(column)
        return (
            ts.isNotNull()
            & (ts >= timestamp_ntz_literal(self.start))
            & (ts < timestamp_ntz_literal(self.end))
        )

    def holds_any(self, *columns: str) -> Column:
        """Return whether any timestamp in ``columns`` is in the window."""
        return any_of(self.holds(column) for column in columns)

    def holds_all(self, *columns: str) -> Column:
        """Return whether all timestamps in ``columns`` are in the window."""
        return all_of(self.holds(column) for column in columns)


NO_WINDOW = ChangeWindow(datetime.min, datetime.max, enabled=False)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before its first day {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, column: str) -> Column:
        """Return whether the date in ``column`` is in the range, or null if the date is null."""
        return col(column).between(self.first, self.last)
