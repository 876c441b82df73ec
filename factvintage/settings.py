"""Build settings that determine the contents of a warehouse."""

import hashlib
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Tolerances and calendar bounds of a build.

    Attributes:
        tolerance: Relative change in value above which a report creates a new version.
        scale_log_tolerance: Maximum log10 distance between a correction factor and a
            power of 1,000 for the superseded value to be classified as a scale error.
        calendar_start: First day of the date dimension.
        screen_start: The screen begins with the first month-end on or after this date.
        calendar_end: Last day of the calendar. Never derived from the system clock, so that
            builds are reproducible.
    """

    tolerance: float = 0.0001
    scale_log_tolerance: float = 0.02
    calendar_start: date = date(2009, 1, 1)
    screen_start: date = date(2010, 1, 31)
    calendar_end: date = date(2024, 12, 31)

    def __post_init__(self) -> None:
        if self.tolerance < 0 or self.scale_log_tolerance < 0:
            raise ValueError("Tolerances cannot be negative")

    @property
    def digest(self) -> str:
        """A short hash of these settings, used in run labels."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:8]


DEFAULTS = Settings()
