"""Thresholds for the warehouse's data quality checks."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """A check passes up to its threshold, warns up to its ``*_warn_*`` value and fails above it."""

    freshness_hours: float = 24
    quarantine_pct: float = 15
    blank_company_pct: float = 15
    zero_skills_pct: float = 85
    min_batch_volume: int = 5
    volume_floor_pct: float = 40
    volume_history_runs: int = 10

    @property
    def freshness_warn_hours(self) -> float:
        return 1.5 * self.freshness_hours

    @property
    def quarantine_warn_pct(self) -> float:
        return 2 * self.quarantine_pct

    @property
    def blank_company_warn_pct(self) -> float:
        return 2 * self.blank_company_pct
