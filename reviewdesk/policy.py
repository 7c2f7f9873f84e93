"""Configurable business rules: cutoff dates, sampling rates, note search and link prefixes."""

from dataclasses import dataclass
from datetime import date, datetime

# The service operates in UTC+3, so the business day rolls over at 21:00 UTC.
UTC_OFFSET_HOURS = 3


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class QueuePolicy:
    """Eligibility rules, start dates and sampling rates for the review queue."""

    # Inclusive start dates, as business days. Regular answers before `regular_lane_start` are
    # not queued, but still count towards the error history.
    newcomer_start: date = date(2021, 12, 24)
    regular_start: date = date(2021, 12, 24)
    failed_start: date = date(2021, 12, 24)
    canceled_start: date = date(2022, 3, 1)
    complaint_start: date = date(2022, 1, 20)
    regular_lane_start: date = date(2022, 3, 7)

    # Offset added to a UTC timestamp to derive its business day.
    utc_offset_hours: float = UTC_OFFSET_HOURS

    # Sentinel tenure end for accounts that are still active, in UTC.
    open_tenure_end: datetime = datetime(2031, 12, 31)

    # Number of active days for which a methodist counts as a newcomer.
    newcomer_days: int = 3

    # Fraction of each assignee's daily tasks to review, per cohort.
    newcomer_share: float = 0.8
    failed_share: float = 1.0
    canceled_share: float = 1.0
    min_regular_share: float = 0.1

    # Lookback window and weighting of the error rate. Design weight is 1 - correctness_weight.
    history_days: int = 15
    correctness_weight: float = 0.7

    # Expected methodist error rate, as (max historical error in percent, rate) tiers plus a
    # fallback rate above the last tier. Operators use their historical rate, with a lower bound.
    methodist_tiers: tuple[tuple[float, float], ...] = (
        (6, 0.06),
        (11, 0.11),
        (16, 0.16),
    )
    methodist_top_rate: float = 0.20
    operator_min_rate: float = 0.10

    # The sample is sized to estimate that rate within `margin` at this z-score (80% confidence).
    z_score: float = 1.28
    margin: float = 0.04

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name.endswith(("_share", "_rate", "_weight")):
                _require(
                    0 <= value <= 1, f"{name} must lie between 0 and 1, got {value}"
                )
        for name in ("newcomer_days", "history_days", "z_score", "margin"):
            _require(getattr(self, name) > 0, f"{name} must be positive")
        limits = [limit for limit, _ in self.methodist_tiers]
        _require(
            limits == sorted(set(limits)), "methodist_tiers must have rising limits"
        )


@dataclass(frozen=True)
class NoteSearch:
    """A literal keyword to find in staff notes, over an inclusive range of business days.

    Staff write "many" in a note when one question contains several tasks.
    """

    keyword: str = "many"
    first_day: date = date(2022, 1, 1)
    last_day: date = date(2022, 3, 31)
    utc_offset_hours: float = UTC_OFFSET_HOURS

    def __post_init__(self) -> None:
        _require(self.keyword != "", "keyword must not be empty")
        _require(
            self.first_day <= self.last_day, "first_day must not be after last_day"
        )


@dataclass(frozen=True)
class LinkPrefixes:
    """URL prefixes for question IDs, and for user IDs on each known channel."""

    question_prefix: str = "https://cms.example/question/"
    channel_prefixes: tuple[tuple[str, str], ...] = (
        ("chat", "https://chat.example/"),
        ("app", "https://cms.example/sessions?user="),
    )
