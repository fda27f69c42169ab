"""What lies behind an alarm: the logins, addresses and names of each flagged time window.

Flagged windows start anywhere, overlap, and differ in width. To find their logins
without comparing all with all, time is cut for each width into slots of that width.
A window touches two slots at most, and a login lies in one, so the two meet on
equal slots and a comparison of times settles the rest. Runs often flag the same
window; it is traced once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions import parsing as P
from authwatch.functions.timefns import MICROS, from_micros, micros
from authwatch.session import stored

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def flagged_windows(verdicts: DataFrame, settings: DataFrame) -> DataFrame:
    """``(run_id, setting_id, start, width)`` of each flagged window once, in microseconds.

    Verdicts on addresses and those of unknown settings are left out.
    """
    widths = settings.select("setting_id", (F.col("time_window_s").cast("bigint") * MICROS).alias("width"))
    start = F.when(F.col("item").rlike(_TIME), micros(F.col("item").try_cast("timestamp_ntz")))
    flagged = verdicts.where("prediction = -1").select("run_id", "setting_id", start.alias("start")).where("start is not null")
    return flagged.join(widths, "setting_id").select("run_id", "setting_id", "start", "width").distinct()


def logins_in(windows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each login once for every one of the distinct ``(start, width)`` windows that holds its time."""
    slot = F.floor(F.col("start") / F.col("width"))
    spread = windows.select("start", "width", F.explode(F.array(slot, slot + 1)).alias("slot"))
    # Parameter sets are few, and so are their widths.
    widths = windows.select("width").distinct()
    at = attempts.where("timestamp is not null").withColumn("at", micros("timestamp")).join(F.broadcast(widths))
    slotted = at.withColumn("slot", F.floor(F.col("at") / F.col("width")))
    return slotted.join(spread, ["width", "slot"]).where("at >= start and at < start + width")


def trace_flagged_windows(verdicts: DataFrame, settings: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row for each flagged window of a run: its logins, failures, and who is behind them.

    ``attempts`` may hold copies of a login, which count once. Distinct and most
    frequent addresses and names are those of failures; of equally frequent ones
    the smallest text is named. Windows without logins stay, with zeros and nulls.
    """
    flagged = stored(flagged_windows(verdicts, settings), "flagged")
    # Only failures need their address and name; other logins are just counted.
    failed = P.is_failure()
    known = attempts.select("attempt_id", "timestamp", *[F.when(failed, F.col(c)).alias(c) for c in ("ip_address", "username")], F.coalesce(failed, F.lit(False)).alias("failed"))
    found = logins_in(flagged.select("start", "width").distinct(), known.distinct())
    # Counts per address and per name come first, so that a busy window is many small groups.
    # A row without a name counts the window's logins.
    window = ["start", "width"]
    kinds = [F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in (("all", F.lit(None).cast("string")), ("ip", F.col("ip_address")), ("user", F.col("username")))]
    wanted = F.filter(F.array(*kinds), lambda k: (k["kind"] == "all") | k["name"].isNotNull())
    counts = found.select(*window, "failed", F.inline(wanted)).groupBy(*window, "kind", "name").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures"))

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    def top(kind: str) -> Column:
        return F.min(of(kind, F.struct((-F.col("n")).alias("n"), "name")))["name"]

    traced = counts.groupBy(*window).agg(
        F.sum(of("all", F.col("n"))).alias("attempts"), F.sum(of("all", F.col("failures"))).alias("failures"),
        F.count(of("ip", F.col("n"))).alias("distinct_ips"), F.count(of("user", F.col("n"))).alias("distinct_usernames"),
        top("ip").alias("top_ip"), top("user").alias("top_username"),
    )
    zeros = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("attempts", "failures", "distinct_ips", "distinct_usernames")]
    return flagged.join(traced, window, "left").select("run_id", "setting_id", from_micros("start").alias("window_start"), *zeros, "top_ip", "top_username")


TRACE_FLAGGED_WINDOWS_SQL = r"""
WITH w AS (
  SELECT DISTINCT v.run_id, v.setting_id, TRY_CAST(v.item AS TIMESTAMP) AS window_start, s.time_window_s AS width
  FROM detector_verdicts v JOIN detector_settings s USING (setting_id)
  WHERE v.prediction = -1 AND regexp_full_match(v.item, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
), a AS (SELECT DISTINCT * FROM login_attempts
), m AS (
  SELECT w.*, a.ip_address, a.username, coalesce(a.login_status = 'failure', false) AS failed
  FROM w JOIN a ON a.timestamp >= w.window_start AND a.timestamp < w.window_start + to_seconds(w.width)
), g AS (
  SELECT run_id, setting_id, window_start, count(*) AS attempts, count(*) FILTER (WHERE failed) AS failures,
         count(DISTINCT ip_address) FILTER (WHERE failed) AS distinct_ips,
         count(DISTINCT username) FILTER (WHERE failed) AS distinct_usernames
  FROM m GROUP BY ALL
), i AS (
  SELECT run_id, setting_id, window_start, ip_address AS top_ip,
         row_number() OVER (PARTITION BY run_id, setting_id, window_start ORDER BY count(*) DESC, ip_address) AS place
  FROM m WHERE failed AND ip_address IS NOT NULL GROUP BY run_id, setting_id, window_start, ip_address
), u AS (
  SELECT run_id, setting_id, window_start, username AS top_username,
         row_number() OVER (PARTITION BY run_id, setting_id, window_start ORDER BY count(*) DESC, username) AS place
  FROM m WHERE failed AND username IS NOT NULL GROUP BY run_id, setting_id, window_start, username
)
SELECT w.run_id, w.setting_id, w.window_start, coalesce(attempts, 0) AS attempts, coalesce(failures, 0) AS failures,
       coalesce(distinct_ips, 0) AS distinct_ips, coalesce(distinct_usernames, 0) AS distinct_usernames, top_ip, top_username
FROM w LEFT JOIN g USING (run_id, setting_id, window_start)
LEFT JOIN (SELECT * FROM i WHERE place = 1) USING (run_id, setting_id, window_start)
LEFT JOIN (SELECT * FROM u WHERE place = 1) USING (run_id, setting_id, window_start)
WHERE w.window_start IS NOT NULL
"""
