"""Signing dates, fiscal years and reporting periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendreach.functions.text import as_column
from spendreach.schema import DATE_SIGNED

# A date with two dashes or two slashes as separators. Year 0000 is not a valid calendar year.
_DATE_PATTERN = r"^(?!0000)\d{4}([-/])\d\d\1\d\d"

_FISCAL_YEAR_OFFSET_DAYS = 92


def parse_dates(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` or ``yyyy/MM/dd`` date from a string column.

    A trailing time is ignored. Invalid dates and other formats return null.
    """
    date_str = F.substring(text, 1, 10)
    return F.when(
        date_str.rlike(_DATE_PATTERN),
        F.replace(date_str, F.lit("/"), F.lit("-")).try_cast("date"),
    )


def fiscal_year(day: Column | str = DATE_SIGNED) -> Column:
    """Return the date's fiscal year. Year N runs from 1 October N-1 through 30 September N."""
    return F.year(F.date_add(day, _FISCAL_YEAR_OFFSET_DAYS))


def month_start(day: Column | str = DATE_SIGNED) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.start}:{self.end}"

    @classmethod
    def fiscal(cls, start_year: int, end_year: int | None = None) -> Period:
        """Create a period for one fiscal year, or for ``start_year`` through ``end_year``."""
        return cls(date(start_year - 1, 10, 1), date(end_year or start_year, 9, 30))

    @classmethod
    def parse(cls, text: str) -> Period:
        """A period such as ``FY2015``, ``FY2012:FY2017`` or ``2014-10-01:2015-09-30``."""
        start, _, end = text.partition(":")
        if start.startswith("FY"):
            return cls.fiscal(
                *(int(year.removeprefix("FY")) for year in (start, end or start))
            )
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def fiscal_years(self) -> range:
        """The fiscal years that overlap the period."""
        start_year, end_year = (
            day.year + (day.month >= 10) for day in (self.start, self.end)
        )
        return range(start_year, end_year + 1)

    def overlaps(self, other: Period) -> bool:
        """Return whether the two periods share at least one day."""
        return self.start <= other.end and other.start <= self.end

    def contains(self, day: Column | str = DATE_SIGNED) -> Column:
        """Return whether a date column falls within the period; null for null dates."""
        return as_column(day).between(self.start, self.end)

    def contains_text(self, text: str) -> Column:
        """Return whether a string column, parsed by :func:`parse_dates`, falls within the period.

        A coarse string range filter is pushed down to the scan, so only rows that pass are parsed.
        """

        def build_range_filter(separator: str) -> Column:
            start, end = (
                day.isoformat().replace("-", separator)
                for day in (self.start, self.end)
            )
            return F.col(text).between(start, end) | F.col(text).startswith(end)

        return (build_range_filter("-") | build_range_filter("/")) & self.contains(
            parse_dates(text)
        )


# By default, footprints are learned on one fiscal year and evaluated on the next.
TRAINING_PERIOD = Period.fiscal(2015)
TESTING_PERIOD = Period.fiscal(2016)
ARCHIVE_PERIOD = Period.fiscal(2012, 2017)
