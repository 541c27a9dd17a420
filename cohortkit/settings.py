"""Dates, windows and random seed that configure a rollout analysis."""

from dataclasses import dataclass
from datetime import UTC, datetime

PILOT_START = datetime(2026, 5, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the plans and jobs. Naive datetimes are interpreted as UTC.

    Attributes:
        control_date: Index date of the control group (customers with no physical card).
        period_days: Length of the pre- and post-periods around the index date.
        pilot_campaign: Normalized name of the campaign that announced the pilot.
        snapshot: As-of timestamp for selecting candidates and computing their features.
        lookback_days: Length of the transaction lookback window for model features.
        label_days: Whole days after issuance within which a card counts as activated.
        calendar_days: If True, ``active_days`` counts UTC dates instead of distinct timestamps.
        holdout_share: Fraction of the labelled rows held out from training.
        seed: Random seed for the holdout split, cross-validation folds and a wave's randomized arm.
    """

    control_date: datetime = PILOT_START
    period_days: int = 60
    pilot_campaign: str = "piloto tarjeta fisica q2"
    snapshot: datetime = PILOT_START
    lookback_days: int = 60
    label_days: int = 30
    calendar_days: bool = False
    holdout_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.period_days < 1 or self.lookback_days < 1:
            raise ValueError("period_days and lookback_days must be at least 1")
        if self.label_days < 0:
            raise ValueError("label_days must not be negative")
        if not 0 < self.holdout_share < 1:
            raise ValueError("holdout_share must lie strictly between 0 and 1")


DEFAULTS = Settings()
