"""Business rules that can be configured per run."""

from dataclasses import dataclass
from datetime import date

SEED = 42


@dataclass(frozen=True)
class Settings:
    """Valid review date range and burst detection thresholds.

    Attributes:
        earliest_date: Review dates before this are treated as placeholders and set to null.
        run_date: Review dates after this are set to null. It is configured rather than read
            from the system clock, so that reruns are reproducible.
        backfill_threshold: More reviews than this by one critic on one date are treated as an
            archive backfill rather than real daily activity.
        burst_threshold: More reviews than this in a critic's trailing week are a burst.
        burst_ratio_threshold: A week with more than this share of a critic's reviews is a burst.
    """

    earliest_date: date = date(1900, 1, 1)
    run_date: date = date(2025, 12, 31)
    backfill_threshold: int = 8
    burst_threshold: int = 10
    burst_ratio_threshold: float = 0.3


DEFAULTS = Settings()
