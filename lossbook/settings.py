"""Business parameters shared by the models and jobs."""

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Dates and thresholds for a pipeline run.

    Attributes:
        as_of: Reporting date, the last day on which premium is earned.
        report_start: First month of the monthly reports.
        history_start: First month-end snapshot date of the policy history.
        calendar_start: First day of the date dimension.
        calendar_end: Exclusive end of the date dimension.
        lookback_days: Lookback window for late-arriving payments in an incremental load.
        min_credible_premium: Minimum earned premium, in dollars, for a loss ratio to be validated.
    """

    as_of: date = date(2025, 12, 31)
    report_start: date = date(2024, 1, 1)
    history_start: date = date(2024, 1, 31)
    calendar_start: date = date(2023, 1, 1)
    calendar_end: date = date(2027, 1, 1)
    lookback_days: int = 3
    min_credible_premium: int = 25_000

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )
        if self.calendar_end <= self.calendar_start:
            raise ValueError("calendar_end must be after calendar_start")

    @property
    def report_period(self) -> tuple[date, date]:
        """Start and end dates of the monthly reports; each may be any day within its month."""
        return self.report_start, self.as_of

    def at(self, as_of: date) -> "Settings":
        """Return a copy of these settings with a different reporting date."""
        return replace(self, as_of=as_of)


DEFAULT_SETTINGS = Settings()
