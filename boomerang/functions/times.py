"""Calendar periods and strict date and timestamp parsing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, when

DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MINUTE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


@dataclass(frozen=True)
class Period:
    """A half-open date range `[start, end)`, with no lower bound if `start` is None."""

    start: date | None
    end: date

    def contains(self, column: str = "order_placed_at") -> Column:
        """Return a predicate that checks whether the timestamp in `column` falls within this period."""
        condition = f"{column} < TIMESTAMP_NTZ '{self.end}'"
        if self.start is not None:
            condition += f" AND {column} >= TIMESTAMP_NTZ '{self.start}'"
        return expr(condition)

    def history(self) -> Period:
        """Return the period covering all dates before this one starts."""
        return Period(None, self.start)

    def months(self) -> list[Period]:
        """Split this period at calendar month boundaries."""
        months, start = [], self.start
        while start < self.end:
            end = min(
                date(start.year + start.month // 12, start.month % 12 + 1, 1), self.end
            )
            months.append(Period(start, end))
            start = end
        return months


def month_label(column: Column | str = "order_placed_at") -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return date_format(column, "yyyy-MM")


def parse_day(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null for invalid input."""
    return when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def parse_minute(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm` format, returning null for invalid input."""
    return when(text.rlike(MINUTE_PATTERN), text.try_cast("timestamp_ntz"))
