"""Constants and parameters shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stages in the candidates table: selected for measurement, shortlisted by cost, and selected for tracing.
MEASURED, SHORTLISTED, FINALIST = 1, 2, 3

# Values of action_type in the usage history.
READ, WRITE = 0, 1

# Catalog codes for the object types included in the analyses.
PROCEDURE = "P"
TABLE = "U"
VIEW = "V"
FUNCTION = "FN"


@dataclass(frozen=True)
class PeakHours:
    """An inclusive range of peak hours. For example, 7 to 18 covers 07:00:00 through 18:59:59."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.start not in range(24) or self.end not in range(24):
            raise ValueError(
                f"peak hours must be whole hours from 0 to 23, not {self.start!r} and {self.end!r}"
            )

    def cover(self, timestamp: Column | str) -> Column:
        """Return whether ``timestamp`` falls within peak hours. Nothing matches if ``end`` is before ``start``."""
        return F.hour(timestamp).between(self.start, self.end)


@dataclass(frozen=True)
class Weights:
    """Weights for CPU time, disk reads and wait time in a procedure's score."""

    cpu: float = 1
    reads: float = 1
    wait: float = 1


def require_parameters(**parameters: object) -> None:
    """Raise a ValueError listing any parameters that are None or an empty string. Jobs call this before writing."""
    missing = [
        name
        for name, value in parameters.items()
        if value is None or (isinstance(value, str) and not value)
    ]
    if missing:
        raise ValueError(f"missing required parameters: {', '.join(missing)}")
