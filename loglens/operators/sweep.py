"""Parameter sets: validation, and running a job once per valid set.

``run_settings`` is a small configuration table. It is validated in Spark
(regexes are compiled by the JVM's own ``java.util.regex.Pattern`` through
``try_reflect``), and only the valid rows are brought to the driver, as job
parameters. A sweep then evaluates every set in *one* scan of the lines: each
line yields an array of per-set results, which is exploded into
``(setting_id, ...)`` rows; a regex shared by several sets runs once per line. Sets are taken ``SETTINGS_PER_SCAN`` at a time, so
a long table costs more scans, never a cross join of lines and sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.records import in_time_range, level_column, time_column
from loglens.settings import DEFAULTS, JobSettings

SETTINGS_PER_SCAN = 16
REGEX_COLUMNS = ("time_regex", "level_regex", "pattern_regex", "error_regex")
TIME_COLUMNS = ("range_start", "range_end", "first_start", "first_end")
REQUIRED_COLUMNS = REGEX_COLUMNS + TIME_COLUMNS + ("interval_minutes",)
CLOCK_REGEX = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"


def _compiles(regex: Column) -> Column:
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), regex
    ).isNotNull()


def validate_run_settings(settings: DataFrame) -> DataFrame:
    """``(setting_id, valid, reason)``; the reason is the first failing check:
    ``missing_value``, ``bad_time``, ``bad_step`` or ``bad_regex``."""
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    bad_time = F.lit(False)
    for c in TIME_COLUMNS:
        bad_time = bad_time | ~F.col(c).rlike(CLOCK_REGEX)
    bad_regex = F.lit(False)
    for c in REGEX_COLUMNS:
        bad_regex = bad_regex | ~_compiles(F.col(c))
    reason = (
        F.when(missing, F.lit("missing_value"))
        .when(bad_time, F.lit("bad_time"))
        .when(F.col("interval_minutes") <= 0, F.lit("bad_step"))
        .when(bad_regex, F.lit("bad_regex"))
    )
    return settings.select("setting_id", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_settings(settings: DataFrame) -> list[tuple[int, JobSettings]]:
    """The valid parameter sets as ``(setting_id, JobSettings)``, by id."""
    checked = settings.join(validate_run_settings(settings), "setting_id").where("valid")
    rows = checked.select("setting_id", *REQUIRED_COLUMNS).orderBy("setting_id").collect()
    return [
        (
            int(r["setting_id"]),
            JobSettings.from_clock(
                range_start=r["range_start"],
                range_end=r["range_end"],
                first_start=r["first_start"],
                first_end=r["first_end"],
                interval_minutes=int(r["interval_minutes"]),
                time_regex=r["time_regex"],
                level_regex=r["level_regex"],
                pattern_regex=r["pattern_regex"],
                error_regex=r["error_regex"],
            ),
        )
        for r in rows
    ]


class LineFields:
    """Per-line fields shared by all parameter sets of a sweep.

    Each distinct regex (and the token length) becomes one column of a single
    code-generated projection, so a regex that several sets use runs once per
    line, whatever the number of sets.
    """

    def __init__(self) -> None:
        self.exprs: dict[tuple, tuple[str, Column]] = {}

    def _get(self, key: tuple, make: Callable[[], Column]) -> Column:
        if key not in self.exprs:
            self.exprs[key] = (f"_f{len(self.exprs)}", make())
        return F.col(self.exprs[key][0])

    def time(self, cfg: JobSettings) -> Column:
        return self._get(("time", cfg.time_regex), lambda: time_column(cfg))

    def level(self, cfg: JobSettings) -> Column:
        return self._get(("level", cfg.level_regex), lambda: level_column(cfg))

    def has(self, regex: str) -> Column:
        return self._get(("has", regex), lambda: C.pattern_test("line", regex))

    def token_length(self) -> Column:
        return self._get(("len",), lambda: C.last_token_length("line"))

    def columns(self) -> list[Column]:
        return [expr.alias(name) for name, expr in self.exprs.values()]


PerSet = Callable[[LineFields, JobSettings], tuple[Column, dict[str, Column]]]


def _sweep_rows(lines: DataFrame, sets: list[tuple[int, JobSettings]], per_set: PerSet,
                one_per_line: bool) -> DataFrame:
    """Exploded per-set hits ``(setting_id, *payload)`` of every line.

    ``per_set(fields, cfg)`` gives the condition a line must meet under that
    set and the payload columns it contributes. Lines meeting no condition
    produce no row. With ``one_per_line`` the copies of a line are dropped
    *before* the explode, on ``(source, offset, hits)``: the shuffle then
    carries each line once with its small array of per-set results, not once
    per set.
    """
    parts = []
    for i in range(0, len(sets), SETTINGS_PER_SCAN):
        fields = LineFields()
        entries, any_hit = [], F.lit(False)
        for sid, cfg in sets[i:i + SETTINGS_PER_SCAN]:
            cond, payload = per_set(fields, cfg)
            values = [F.lit(sid).cast("bigint").alias("setting_id")]
            values += [v.alias(k) for k, v in payload.items()]
            entries.append(F.when(cond, F.struct(*values)))
            any_hit = any_hit | F.coalesce(cond, F.lit(False))
        base = lines.select("source", "offset", *fields.columns())
        row = F.struct(F.array(*entries).alias("hits"), any_hit.alias("any_hit"))
        # Exploding the one-element array keeps the filter above the
        # projection; pushed below it, the filter would re-run the regexes.
        per_line = base.select("source", "offset", F.inline(F.array(row))).where("any_hit")
        if one_per_line:
            per_line = per_line.select("source", "offset", "hits").distinct()
        exploded = per_line.select(F.explode("hits").alias("h")).where(F.col("h").isNotNull())
        parts.append(exploded.select("h.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _runnable(lines: DataFrame, sets: list) -> tuple[DataFrame, list]:
    """The arguments as given, or no lines for a default set: without parameter
    sets a sweep has no rows, but its columns stay."""
    return (lines, sets) if sets else (lines.limit(0), [(0, DEFAULTS)])


def sweep_pattern_counts(lines: DataFrame, sets: list[tuple[int, JobSettings]]) -> DataFrame:
    """Job 1 per set: ``(setting_id, level, n)``."""
    lines, sets = _runnable(lines, sets)

    def per_set(f: LineFields, cfg: JobSettings):
        cond = in_time_range(f.time(cfg), cfg) & f.has(cfg.pattern_regex)
        return cond, {"level": f.level(cfg)}

    hits = _sweep_rows(lines, sets, per_set, one_per_line=True)
    counts = hits.groupBy("setting_id", "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("level").isNotNull())


def sweep_level_counts(lines: DataFrame, sets: list[tuple[int, JobSettings]]) -> DataFrame:
    """Job 3 per set: ``(setting_id, level, n)``."""
    lines, sets = _runnable(lines, sets)

    def per_set(f: LineFields, cfg: JobSettings):
        level = f.level(cfg)
        return level.isNotNull(), {"level": level}

    hits = _sweep_rows(lines, sets, per_set, one_per_line=True)
    return hits.groupBy("setting_id", "level").agg(F.count(F.lit(1)).alias("n"))


def sweep_max_token_length(lines: DataFrame, sets: list[tuple[int, JobSettings]]) -> DataFrame:
    """Job 4 per set: ``(setting_id, level, max_length)``; a maximum needs no
    de-duplication."""
    lines, sets = _runnable(lines, sets)

    def per_set(f: LineFields, cfg: JobSettings):
        level = f.level(cfg)
        cond = level.isNotNull() & f.has(cfg.pattern_regex)
        return cond, {"level": level, "len": f.token_length()}

    hits = _sweep_rows(lines, sets, per_set, one_per_line=False)
    return hits.groupBy("setting_id", "level").agg(F.max("len").alias("max_length"))


def sweep_error_intervals(lines: DataFrame, sets: list[tuple[int, JobSettings]]) -> DataFrame:
    """Job 2 with grid intervals per set: ``(setting_id, interval_label, n)``."""
    lines, sets = _runnable(lines, sets)

    def per_set(f: LineFields, cfg: JobSettings):
        k = C.grid_interval(f.time(cfg), cfg.first_start, cfg.first_end, cfg.step_seconds)
        cond = f.has(cfg.error_regex) & k.isNotNull()
        return cond, {"k": k}

    hits = _sweep_rows(lines, sets, per_set, one_per_line=True)
    counts = hits.groupBy("setting_id", "k").agg(F.count(F.lit(1)).alias("n"))
    label = None
    for sid, cfg in sets:
        this = C.interval_label("k", cfg.first_start, cfg.first_end, cfg.step_seconds)
        label = (F.when(F.col("setting_id") == sid, this) if label is None
                 else label.when(F.col("setting_id") == sid, this))
    return counts.select("setting_id", label.alias("interval_label"), "n")
