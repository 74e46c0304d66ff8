"""Business rules: the thresholds and labels that jobs apply to employee records."""

import tomllib
from dataclasses import dataclass, is_dataclass, replace
from pathlib import Path
from typing import Any

# Required columns: a record missing any of these cannot be used for analysis.
CRITICAL_COLUMNS = ("id", "name", "age", "salary")

# Expected (min, max) for each numeric column, inclusive.
EXPECTED_RANGES = {
    "age": (18, 80),
    "salary": (30_000, 200_000),
    "rating": (1, 5),
    "bonus": (0, 50_000),
    "projects_completed": (0, 50),
    "satisfaction_score": (1, 10),
}
LEVEL_RANGE = (1, 10)


@dataclass(frozen=True)
class Bands:
    """Labeled bins, with `limits` as their exclusive upper bounds in ascending order.

    The last bin is unbounded and covers all remaining values.
    """

    limits: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.limits or len(self.labels) != len(self.limits) + 1:
            raise ValueError(
                "bands need at least one limit, and one more label than limits"
            )
        if list(self.limits) != sorted(set(self.limits)):
            raise ValueError(f"band limits must ascend: {self.limits}")


@dataclass(frozen=True)
class PerformanceThresholds:
    """Exclusive thresholds for completed projects and satisfaction score."""

    projects: int
    satisfaction: float


@dataclass(frozen=True)
class Rules:
    """Configuration for derived columns and performance segments.

    `performance_flag` sets the looser thresholds for every record's `is_high_performer` column;
    `high_performer` sets the stricter thresholds for the published segment and for mentors.
    """

    name_suffix: str = "User"
    age_groups: Bands = Bands((25, 40, 60), ("Young", "Adult", "Middle-aged", "Senior"))
    salary_categories: Bands = Bands((50_000, 100_000), ("Low", "Medium", "High"))
    performance_flag: PerformanceThresholds = PerformanceThresholds(
        projects=20, satisfaction=7.0
    )
    high_performer: PerformanceThresholds = PerformanceThresholds(
        projects=25, satisfaction=8.0
    )
    underperformer: PerformanceThresholds = PerformanceThresholds(
        projects=5, satisfaction=4.0
    )
    senior_projects: int = 25
    senior_count: int = 2
    well_paid_salary: float = 60_000


DEFAULT_RULES = Rules()


def load_rules(path: str | Path) -> Rules:
    """Load the default rules with overrides from a local TOML file keyed by field name."""
    return _apply_overrides(
        DEFAULT_RULES, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_overrides(default: Any, value: Any) -> Any:
    if not is_dataclass(default):
        return tuple(value) if isinstance(value, list) else value
    fields = {
        name: _apply_overrides(getattr(default, name, None), new)
        for name, new in value.items()
    }
    return replace(default, **fields)
