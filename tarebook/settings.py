"""Run parameters for the dispatch report."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Literal, get_args

DayMatch = Literal["day_of_month", "date"]

TITLE_TEMPLATE = "Dispatch Status for %s at %s"


@dataclass(frozen=True)
class ReportRun:
    """The as-of time and scope shared by every table in a report.

    Attributes:
        as_of: Local time of the report. Selects the report day; it does not time travel the data.
        history: Length of the lookback window, in days of planning date.
        plants: Codes of the plants that get their own tables, in page order.
        day_match: How a timestamp is matched to the report day. `day_of_month` is the established
            rule and matches 5 February to 5 March; use `date` when history exceeds 27 days.
    """

    as_of: datetime
    history: int = 8
    plants: tuple[str, ...] = ("2000", "1000")
    day_match: DayMatch = "day_of_month"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of is read on the plants' local clock and takes no time zone"
            )
        if self.history < 0:
            raise ValueError("history must not be negative")
        if not self.plants or len(set(self.plants)) != len(self.plants):
            raise ValueError("plants must list at least one code, and none twice")
        if self.day_match not in get_args(DayMatch):
            raise ValueError(f"day_match must be one of {get_args(DayMatch)}")

    @property
    def day(self) -> date:
        return self.as_of.date()

    @property
    def first_day(self) -> date:
        """First planning date in the lookback window."""
        return self.day - timedelta(days=self.history)

    @property
    def cutoff(self) -> str:
        """`first_day` in the feed's `yyyyMMdd` date format."""
        return f"{self.first_day:%Y%m%d}"

    @property
    def title(self) -> str:
        return TITLE_TEMPLATE % (f"{self.as_of:%d-%m-%Y}", f"{self.as_of:%H:%M}")


# The named queries default to the as-of times of the stored snapshot and the later fetch.
STORED_RUN = ReportRun(datetime(2024, 3, 5, 14, 30))
FETCHED_RUN = ReportRun(datetime(2024, 3, 5, 16, 45))
FIRST_DAY = date(2024, 1, 1)
