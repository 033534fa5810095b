"""Column expressions that read fields out of a raw log line.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation with no Python worker. Each takes the regex as a
plain string, which Spark folds into a literal and compiles once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.settings import PATTERN_PREFILTERS, SECONDS_PER_DAY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(line: Column | str, regex: str) -> Column:
    """Leftmost whole match of ``regex`` in the line, NULL when there is none."""
    return F.regexp_substr(_col(line), F.lit(regex))


_PLAIN = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 _-,:;=/@#%'\"<>!~`")


def is_plain_literal(regex: str) -> bool:
    """True when ``regex`` has no metacharacter, so it only matches itself."""
    return bool(regex) and all(ch in _PLAIN for ch in regex)


def literal_alternatives(regex: str) -> list[str] | None:
    """The words of a regex that is a plain alternation such as
    ``(INFO|DEBUG|ERROR|WARN)``; None for any other regex. Such a regex can
    only ever match one of these words, which bounds the number of groups."""
    body = regex[1:-1] if regex.startswith("(") and regex.endswith(")") else regex
    words = body.split("|")
    if all(is_plain_literal(w) for w in words):
        return words
    return None


def contains_match(line: Column | str, regex: str) -> Column:
    """True when ``regex`` matches anywhere in the line.

    A regex without metacharacters is a plain substring test, which Spark
    runs without the regex engine.
    """
    if is_plain_literal(regex):
        return _col(line).contains(regex)
    return _col(line).rlike(regex)


def pattern_test(line: Column | str, pattern: str) -> Column:
    """True when the pattern occurs in the line. For a pattern with a known
    necessary condition (``PATTERN_PREFILTERS``) that cheaper regex runs
    first, and the full one only on the lines it lets through."""
    prefilter = PATTERN_PREFILTERS.get(pattern)
    if prefilter is None:
        return contains_match(line, pattern)
    return _col(line).rlike(prefilter) & _col(line).rlike(pattern)


def pattern_match(line: Column | str, pattern: str) -> Column:
    """Leftmost match of the pattern, NULL when there is none; the known
    necessary condition, if any, is tested first."""
    prefilter = PATTERN_PREFILTERS.get(pattern)
    if prefilter is None:
        return first_match(line, pattern)
    return F.when(_col(line).rlike(prefilter), first_match(line, pattern))


def clock_seconds(clock: Column) -> Column:
    """``HH:mm:ss`` text -> seconds after midnight; NULL if not a possible time.

    The text is parsed as a UTC time on the epoch day, so the session time
    zone plays no part. Hour 24, minute 60 and the like give NULL.
    """
    parsed = F.try_to_timestamp(F.concat(clock, F.lit("Z")), F.lit("HH:mm:ssX"))
    return F.unix_seconds(parsed).cast("int")


def last_token_length(line: Column | str) -> Column:
    """Length in UTF-16 code units of the text after the last space.

    Trailing spaces are cut first (tabs and carriage returns stay), so a
    line ending in spaces measures its last non-empty token. An empty line
    measures 0.
    """
    token = F.substring_index(F.rtrim(_col(line)), " ", -1)
    return (F.octet_length(F.encode(token, "UTF-16BE")) / 2).cast("int")


def grid_interval(second_of_day: Column | str, first_start: int, first_end: int,
                  step_seconds: int) -> Column:
    """Index of the fixed interval holding the time; NULL before ``first_start``.

    Interval 0 runs from ``first_start`` to ``first_end``; interval ``k`` ends
    ``k`` steps after ``first_end``, all bounds included.
    """
    t = _col(second_of_day)
    k = F.greatest(F.lit(0), F.ceil((t - F.lit(first_end)) / F.lit(step_seconds)))
    return F.when(t >= F.lit(first_start), k.cast("bigint"))


def _clock_text(seconds: Column) -> Column:
    s = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d.000", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60
    )


def interval_label(k: Column | str, first_start: int, first_end: int,
                   step_seconds: int) -> Column:
    """``'HH:mm:ss.000 to HH:mm:ss.000'`` label of interval ``k``.

    End of ``k`` is ``first_end + k * step`` modulo one day; the start is
    ``first_start`` for ``k = 0`` and one second after the end of ``k - 1``
    otherwise.
    """
    k = _col(k).cast("bigint")
    end = F.lit(first_end) + k * F.lit(step_seconds)
    start = F.when(k == 0, F.lit(first_start)).otherwise(end - F.lit(step_seconds) + 1)
    return F.concat(_clock_text(start), F.lit(" to "), _clock_text(end))
