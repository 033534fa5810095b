"""Parameters of the log jobs.

Every job reads its regexes and time bounds from one frozen ``JobSettings``.
Times of day are whole seconds after midnight (0-86399); the constructor
``JobSettings.from_clock`` accepts ``HH:mm:ss`` strings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

SECONDS_PER_DAY = 86400

# Default job parameters: the time, level, pattern and error regexes, the
# open time-of-day range 10:00:00-14:30:00, the first error interval
# 10:00:00-10:05:00 and a step of 5 minutes between later intervals.
DEFAULT_TIME_REGEX = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
DEFAULT_LEVEL_REGEX = "(INFO|DEBUG|ERROR|WARN)"
DEFAULT_PATTERN_REGEX = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
DEFAULT_ERROR_REGEX = "ERROR"
DEFAULT_RANGE = ("10:00:00", "14:30:00")
DEFAULT_FIRST_INTERVAL = ("10:00:00", "10:05:00")
DEFAULT_INTERVAL_MINUTES = 5

# A cheap necessary condition for the default pattern: five consecutive
# three-character units, each character class merged across the two unit
# kinds. Every match of the default pattern also matches it, so testing it
# first (without alternation) only skips lines that cannot match.
PATTERN_PREFILTERS = {
    DEFAULT_PATTERN_REGEX: "(?:[a-cA-Z][e-g5-9][0-3f-w]){5}",
}

# Label of an error interval as written in saved reports.
INTERVAL_LABEL_REGEX = (
    "[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3} to [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}"
)

MALFORMED_MODES = ("skip", "fail")


def clock_to_seconds(clock: str) -> int:
    """``'HH:mm:ss'`` -> seconds after midnight; raises ``ValueError`` if impossible."""
    parts = clock.split(":")
    if len(parts) != 3 or not all(len(p) == 2 and p.isdigit() for p in parts):
        raise ValueError(f"not an HH:mm:ss time: {clock!r}")
    h, m, s = (int(p) for p in parts)
    if h > 23 or m > 59 or s > 59:
        raise ValueError(f"impossible time of day: {clock!r}")
    return h * 3600 + m * 60 + s


@dataclass(frozen=True)
class JobSettings:
    """One parameter set of the log jobs.

    ``range_start``/``range_end`` bound the pattern count (both excluded).
    ``first_start``/``first_end`` bound error interval 0 (both included);
    interval ``k > 0`` ends ``step_seconds * k`` after ``first_end`` and
    starts one second after interval ``k - 1`` ends, wrapping at midnight.
    ``on_malformed`` is ``'skip'`` (lines lacking a needed field are left
    out) or ``'fail'`` (the job raises on the first such line).
    """

    time_regex: str = DEFAULT_TIME_REGEX
    level_regex: str = DEFAULT_LEVEL_REGEX
    pattern_regex: str = DEFAULT_PATTERN_REGEX
    error_regex: str = DEFAULT_ERROR_REGEX
    range_start: int = 36000
    range_end: int = 52200
    first_start: int = 36000
    first_end: int = 36300
    step_seconds: int = 300
    on_malformed: str = "skip"

    def __post_init__(self) -> None:
        if self.step_seconds <= 0:
            raise ValueError("step_seconds must be positive")
        if self.on_malformed not in MALFORMED_MODES:
            raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}")
        for name in ("range_start", "range_end", "first_start", "first_end"):
            value = getattr(self, name)
            if not 0 <= value < SECONDS_PER_DAY:
                raise ValueError(f"{name} is not a time of day: {value}")

    @classmethod
    def from_clock(
        cls,
        range_start: str = DEFAULT_RANGE[0],
        range_end: str = DEFAULT_RANGE[1],
        first_start: str = DEFAULT_FIRST_INTERVAL[0],
        first_end: str = DEFAULT_FIRST_INTERVAL[1],
        interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
        **regexes: str,
    ) -> "JobSettings":
        return cls(
            range_start=clock_to_seconds(range_start),
            range_end=clock_to_seconds(range_end),
            first_start=clock_to_seconds(first_start),
            first_end=clock_to_seconds(first_end),
            step_seconds=60 * int(interval_minutes),
            **regexes,
        )

    def strict(self) -> "JobSettings":
        return replace(self, on_malformed="fail")

    @property
    def cursor_period(self) -> int:
        """Number of intervals after which interval ends repeat (mod one day)."""
        return SECONDS_PER_DAY // math.gcd(self.step_seconds, SECONDS_PER_DAY)

DEFAULTS = JobSettings()
