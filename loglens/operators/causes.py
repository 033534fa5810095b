"""What happened around an error in other services: the error before it, and the
way of a request through the services that logged it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.records import LINE_KEY, derive, one_row_per_line, time_column
from loglens.settings import DEFAULTS, SECONDS_PER_DAY, JobSettings
from loglens.storage import join_counted, materialize

REQUEST_ID = "(?<![0-9A-Za-z])[0-9a-f]{12}(?![0-9A-Za-z])"


def _after_each(slots: DataFrame, at: str, within: str | None = None) -> DataFrame:
    """Add ``state`` and ``before``: the latest event and the latest one of another
    service, after a slot and before it.

    A slot has the same two for itself, ``top`` and ``other``. Where it has one
    service only, the other event comes from the slot before, or from
    further back while that holds nothing but the same service.
    """
    order = (Window.partitionBy(within) if within else Window.partitionBy(F.lit(0))).orderBy(at)
    top, last, last_other = F.col("top"), F.col("_last.top"), F.col("_last.other")
    inherited = F.when(last["service"] != top["service"], last).otherwise(last_other)
    known = slots.withColumn("_last", F.lag(F.struct("top", "other")).over(order)).withColumn(
        "_other", F.coalesce("other", inherited))
    state = F.struct("top", F.last("_other", ignorenulls=True).over(order).alias("other"))
    return known.withColumn("state", state).withColumn("before", F.lag("state").over(order)).drop("_last", "_other")


def preceding_errors(lines: DataFrame, files: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """For each error line, the latest earlier error of another service.

    Returns ``(source, offset, service, previous_source, previous_offset,
    previous_service, lag_seconds)``. Of several errors at that moment the one
    with the least source and offset is named; without an earlier error the
    last four are NULL. Lines of files without a catalog row or day, and lines
    without a valid time, are left out.

    Error lines are never compared with each other. Each second with errors
    keeps two of them, of different services, which is enough to answer for
    every service. Seconds are ordered within a day and days among themselves,
    so a service or hour full of errors adds no work beyond its lines.
    """
    spark = lines.sparkSession
    found = one_row_per_line(lines.where(C.contains_match("line", cfg.error_regex)).select(
        *LINE_KEY, time_column(cfg).alias("at"))).where("at IS NOT NULL")
    dated = files.where("log_date IS NOT NULL").select("source", "service", F.unix_date("log_date").alias("day"))
    errors = materialize(spark, join_counted(found, dated, ["source"]), "timed-errors")

    event = F.struct("day", "at", "source", "offset", "service")
    firsts = errors.groupBy("day", "at", "service").agg(F.min(F.struct("source", "offset")).alias("first"))
    firsts = firsts.select("day", "at", "first.*", "service")
    slots = firsts.groupBy("day", "at").agg(F.array_sort(F.collect_list(event)).alias("e"))  # one a service
    seconds = _after_each(slots.select("day", "at", F.get("e", F.lit(0)).alias("top"), F.get("e", F.lit(1)).alias("other")), "at", "day")
    seconds = materialize(spark, seconds.select("day", "at", "state", "before"), "error-seconds")
    days = seconds.groupBy("day").agg(F.max_by("state", "at").alias("s")).select("day", "s.top", "s.other")
    carried = _after_each(days, "day").select("day", F.col("before").alias("carried"))  # one row a day

    states = seconds.join(F.broadcast(carried), "day").select(
        "day", "at", F.array("before.top", "before.other", "carried.top", "carried.other").alias("earlier"))
    joined = join_counted(errors, states, ["day", "at"])
    previous = F.get(F.filter("earlier", lambda e: e["service"] != F.col("service")), F.lit(0))
    lag = (F.col("day") - F.col("p.day")).cast("bigint") * SECONDS_PER_DAY + F.col("at") - F.col("p.at")
    return joined.withColumn("p", previous).select(
        *LINE_KEY, "service", F.col("p.source").alias("previous_source"), F.col("p.offset").alias("previous_offset"),
        F.col("p.service").alias("previous_service"), lag.alias("lag_seconds"))


def moment_of(day: Column | str, second: Column | str) -> Column:
    """The zone-less timestamp of a second of a day."""
    seconds = F.col(second) if isinstance(second, str) else second
    day = F.col(day) if isinstance(day, str) else day
    return day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def request_traces(lines: DataFrame, files: DataFrame, id_regex: str = REQUEST_ID,
                   cfg: JobSettings = DEFAULTS) -> DataFrame:
    """One row per request id: ``(request_id, n_lines, n_errors, first_seen,
    last_seen, services)``.

    A line belongs to every id in it. ``services`` are in the order in which the
    request reached them, those without a known time last. Lines are added up
    per id and file before the catalog is joined, so an id that fills a file
    adds one row to the join.
    """
    ids = F.array_distinct(F.regexp_extract_all("line", F.lit(id_regex), F.lit(0)))
    fields = derive(lines, *LINE_KEY, ids=ids, is_error=C.contains_match("line", cfg.error_regex), at=time_column(cfg))
    single = one_row_per_line(fields.where(F.size("ids") > 0)).withColumn("request_id", F.explode("ids"))
    per_file = single.groupBy("request_id", "source").agg(
        F.count("*").alias("n"), F.count_if("is_error").alias("errors"), F.min("at").alias("first"), F.max("at").alias("last"))
    dated = join_counted(per_file, files.select("source", "service", "log_date"), ["source"], "left")
    per_service = dated.groupBy("request_id", "service").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors"),
        F.min(moment_of("log_date", "first")).alias("first"), F.max(moment_of("log_date", "last")).alias("last"))
    reached = F.when(F.col("service").isNotNull(), F.struct(F.col("first").isNull(), "first", "service"))
    return per_service.groupBy("request_id").agg(
        F.sum("n").alias("n_lines"), F.sum("errors").alias("n_errors"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.array_sort(F.collect_list(reached))["service"].alias("services"))


_TIMED_SQL = """
  SELECT DISTINCT l.source, l."offset", f.service, f.log_date, l.line,
    CASE WHEN regexp_matches(c, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
         THEN f.log_date + CAST(c AS TIME) END AS moment
  FROM (SELECT *, regexp_extract(line, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AS c FROM log_lines) l
"""

PRECEDING_ERRORS_SQL = f"""
WITH errors AS (
  SELECT * FROM ({_TIMED_SQL} JOIN log_files f ON l.source = f.source WHERE contains(l.line, 'ERROR'))
  WHERE moment IS NOT NULL
), ranked AS (
  SELECT e.source, e."offset", e.service, p.source AS previous_source, p."offset" AS previous_offset,
    p.service AS previous_service, CAST(epoch(e.moment) - epoch(p.moment) AS BIGINT) AS lag_seconds,
    row_number() OVER (PARTITION BY e.source, e."offset" ORDER BY p.moment DESC, p.source, p."offset") AS place
  FROM errors e LEFT JOIN errors p ON p.moment < e.moment AND p.service <> e.service
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
"""

REQUEST_TRACES_SQL = f"""
WITH timed AS ({_TIMED_SQL} LEFT JOIN log_files f ON l.source = f.source),
found AS (
  SELECT source, "offset", service, moment, contains(line, 'ERROR') AS is_error, unnest(list_distinct(list_filter(
    regexp_split_to_array(line, '[^0-9A-Za-z]+'), lambda w: regexp_full_match(w, '[0-9a-f]{{12}}')))) AS request_id
  FROM timed
), reached AS (
  SELECT request_id, service, min(moment) AS first FROM found WHERE service IS NOT NULL GROUP BY 1, 2
), ordered AS (
  SELECT request_id, list(service ORDER BY first NULLS LAST, service) AS services FROM reached GROUP BY 1
)
SELECT request_id, count(*) AS n_lines, count(*) FILTER (WHERE is_error) AS n_errors,
  min(moment) AS first_seen, max(moment) AS last_seen, coalesce(any_value(o.services), []) AS services
FROM found LEFT JOIN ordered o USING (request_id) GROUP BY request_id
"""
