"""Patterns in each key's time-ordered attempts: streaks, bursts, failures before a success.

All three are phrased as running sums and previous values over the ordered
scan, never as ``Window.partitionBy(key)`` (one task per key) or as a self-join
that pairs every row with its neighbours (quadratic in a busy key). A gateway
address or a guessed username holding a large share of the log therefore
spreads over many tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions import parsing as P
from authwatch.functions.timefns import MICROS, micros
from authwatch.operators.dedupe import one_per_attempt
from authwatch.operators.scan import ordered_scan


def _by_time():
    return [F.col("timestamp").asc(), F.col("attempt_id").asc()]


# --------------------------------------------------------------------------- failure streaks

def failure_streaks(attempts: DataFrame) -> DataFrame:
    """Per username: the longest run of failures not broken by a success.

    A success closes a streak; other statuses are ignored. The streak a
    failure belongs to is numbered by the successes before it, a running sum,
    so streaks fall out of one aggregation on (username, successes so far).
    """
    a = one_per_attempt(attempts, "username", "timestamp", "login_status")
    rows = a.where(
        F.col("timestamp").isNotNull() & F.col("username").isNotNull() & (P.is_failure() | P.is_success())
    ).select(
        "username", "timestamp", "attempt_id",
        P.is_success().cast("bigint").alias("_succ"),
        P.is_failure().alias("_fail"),
    )
    scanned = ordered_scan(rows, ["username"], _by_time(), sums=["_succ"])
    streaks = (
        scanned.where(F.col("_fail"))
        .groupBy("username", F.col("_succ_cum").alias("_seg"))
        .agg(F.count(F.lit(1)).alias("_len"), F.min(F.struct("timestamp", "attempt_id")).alias("_start"))
    )
    best = streaks.groupBy("username").agg(
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_best"),
        F.sum("_len").alias("failures"),
    )
    return best.select(
        "username",
        (-F.col("_best.neg_len")).cast("bigint").alias("longest_streak"),
        F.col("_best.start.timestamp").alias("streak_start"),
        F.col("failures").cast("bigint"),
    )


FAILURE_STREAKS_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts), r AS (
  SELECT username, timestamp, attempt_id, login_status,
         count(*) FILTER (WHERE login_status = 'success') OVER (
           PARTITION BY username ORDER BY timestamp, attempt_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM a WHERE timestamp IS NOT NULL AND username IS NOT NULL AND login_status IN ('success', 'failure')
), s AS (
  SELECT username, seg, count(*) AS len, min(timestamp) AS start FROM r
  WHERE login_status = 'failure' GROUP BY username, seg
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY len DESC, start) AS rk,
         sum(len) OVER (PARTITION BY username) AS total FROM s
)
SELECT username, CAST(len AS BIGINT) AS longest_streak, start AS streak_start, CAST(total AS BIGINT) AS failures
FROM ranked WHERE rk = 1
"""


# --------------------------------------------------------------------------- attack bursts

def attack_bursts(attempts: DataFrame, gap_s: int = 300) -> DataFrame:
    """Per address, failures grouped into bursts split by more than ``gap_s`` seconds of quiet.

    One scan gives each failure the previous failure's time, which marks
    burst starts; a second gives the running count of starts, which numbers
    the bursts.
    """
    a = one_per_attempt(attempts, "ip_address", "timestamp", "username", "protocol", "login_status")
    fails = a.where(F.col("timestamp").isNotNull() & F.col("ip_address").isNotNull() & P.is_failure()).select(
        "ip_address", "timestamp", "attempt_id", "username", "protocol", micros("timestamp").alias("_us")
    )
    prev = ordered_scan(fails, ["ip_address"], _by_time(), lags=["_us"])
    starts = prev.withColumn(
        "_new",
        (F.col("_us_prev").isNull() | ((F.col("_us") - F.col("_us_prev")) > F.lit(int(gap_s) * MICROS))).cast("bigint"),
    ).drop("_us_prev")
    numbered = ordered_scan(starts, ["ip_address"], _by_time(), sums=["_new"])
    return (
        numbered.groupBy("ip_address", "_new_cum")
        .agg(
            F.min("timestamp").alias("burst_start"),
            F.max("timestamp").alias("burst_end"),
            F.count(F.lit(1)).alias("attempts"),
            F.countDistinct("username").alias("distinct_usernames"),
            F.countDistinct("protocol").alias("distinct_protocols"),
        )
        .select(
            "ip_address", "burst_start", "burst_end", F.col("attempts").cast("bigint"),
            F.col("distinct_usernames").cast("bigint"), F.col("distinct_protocols").cast("bigint"),
        )
    )


def attack_bursts_sql(gap_s: int = 300) -> str:
    return f"""
WITH a AS (SELECT DISTINCT * FROM login_attempts), f AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY ip_address ORDER BY timestamp, attempt_id) AS prev
  FROM a WHERE login_status = 'failure' AND timestamp IS NOT NULL AND ip_address IS NOT NULL
), b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR timestamp - prev > INTERVAL {int(gap_s)} SECOND THEN 1 ELSE 0 END)
         OVER (PARTITION BY ip_address ORDER BY timestamp, attempt_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM f
)
SELECT ip_address, min(timestamp) AS burst_start, max(timestamp) AS burst_end, count(*) AS attempts,
       count(DISTINCT username) AS distinct_usernames, count(DISTINCT protocol) AS distinct_protocols
FROM b GROUP BY ip_address, burst
"""


ATTACK_BURSTS_SQL = attack_bursts_sql(300)


# --------------------------------------------------------------------------- success after failures

def success_after_failures(attempts: DataFrame, lookback_s: int = 600, min_failures: int = 5) -> DataFrame:
    """Successes preceded, from the same address, by ``min_failures`` or more failures in ``lookback_s``.

    Counting failures in ``[t - lookback, t)`` is a difference of two running
    counts, read off by probe rows placed at both ends of every success's
    window and sorted before the failures of the same instant.

    Distinct usernames use the same running sum: a username is present at
    ``t`` when it failed in ``[t - lookback, t)``, i.e. ``t`` lies in the union
    of ``(s, s + lookback]`` over its failure times ``s``. Each failure adds
    only the part of its interval that the previous failure of the same
    (address, username) did not cover, ``(max(s, p + lookback), s + lookback]``,
    so the pieces are disjoint and the number of usernames present at ``t`` is
    the running sum of +1 at piece starts and -1 at piece ends before ``t``.
    """
    L = int(lookback_s) * MICROS
    a = one_per_attempt(attempts, "ip_address", "timestamp", "username", "login_status")
    base = a.where(F.col("timestamp").isNotNull() & F.col("ip_address").isNotNull())
    base = base.select("attempt_id", "ip_address", "username", "timestamp", "login_status",
                       micros("timestamp").alias("_us"))
    fails = base.where(P.is_failure())
    succ = base.where(P.is_success())

    named = fails.where(F.col("username").isNotNull()).select("ip_address", "username", "timestamp", "attempt_id", "_us")
    prev = ordered_scan(named, ["ip_address", "username"], _by_time(), lags=["_us"])
    piece_start = F.greatest(F.col("_us"), F.coalesce(F.col("_us_prev") + F.lit(L), F.col("_us")))
    pieces = prev.select("ip_address", "attempt_id", piece_start.alias("_a"), (F.col("_us") + F.lit(L)).alias("_b"))
    pieces = pieces.where(F.col("_a") < F.col("_b"))

    # Event rows (kind 1) and probe rows (kind 0); a probe sees only events strictly earlier.
    def ev(df, t, d_fail, d_user, tag):
        return df.select(
            "ip_address", t.alias("_t"), F.lit(1).alias("_kind"), F.col("attempt_id").alias("_id"), F.lit(tag).alias("_tag"),
            F.lit(d_fail).cast("bigint").alias("_df"), F.lit(d_user).cast("bigint").alias("_du"),
        )

    events = (
        ev(fails, F.col("_us"), 1, 0, 0)
        .unionByName(ev(pieces, F.col("_a"), 0, 1, 1))
        .unionByName(ev(pieces, F.col("_b"), 0, -1, 2))
    )
    probes = succ.select(
        "ip_address", F.explode(F.array(
            F.struct(F.col("_us").alias("_t"), F.lit(3).alias("_tag")),
            F.struct((F.col("_us") - F.lit(L)).alias("_t"), F.lit(4).alias("_tag")),
        )).alias("_p"), F.col("attempt_id").alias("_id"),
    ).select(
        "ip_address", "_p._t", F.lit(0).alias("_kind"), "_id", "_p._tag",
        F.lit(0).cast("bigint").alias("_df"), F.lit(0).cast("bigint").alias("_du"),
    )
    order = [F.col("_t").asc(), F.col("_kind").asc(), F.col("_id").asc(), F.col("_tag").asc()]
    scanned = ordered_scan(events.unionByName(probes), ["ip_address"], order, sums=["_df", "_du"])
    at = scanned.where(F.col("_kind") == 0).groupBy(F.col("_id").alias("attempt_id")).agg(
        F.max(F.when(F.col("_tag") == 3, F.col("_df_cum"))).alias("_f_end"),
        F.max(F.when(F.col("_tag") == 4, F.col("_df_cum"))).alias("_f_start"),
        F.max(F.when(F.col("_tag") == 3, F.col("_du_cum"))).alias("_users"),
    )
    out = at.select(
        "attempt_id",
        (F.col("_f_end") - F.col("_f_start")).cast("bigint").alias("prior_failures"),
        F.col("_users").cast("bigint").alias("prior_usernames"),
    ).where(F.col("prior_failures") >= int(min_failures))
    return out.join(succ.select("attempt_id", "ip_address", "username", "timestamp"), "attempt_id").select(
        "attempt_id", "ip_address", "username", "timestamp", "prior_failures", "prior_usernames"
    )


def success_after_failures_sql(lookback_s: int = 600, min_failures: int = 5) -> str:
    return f"""
WITH a AS (SELECT DISTINCT * FROM login_attempts WHERE timestamp IS NOT NULL AND ip_address IS NOT NULL),
s AS (SELECT * FROM a WHERE login_status = 'success'),
f AS (SELECT * FROM a WHERE login_status = 'failure')
SELECT s.attempt_id, s.ip_address, s.username, s.timestamp, count(*) AS prior_failures,
       count(DISTINCT f.username) AS prior_usernames
FROM s JOIN f ON f.ip_address = s.ip_address
  AND f.timestamp >= s.timestamp - INTERVAL {int(lookback_s)} SECOND AND f.timestamp < s.timestamp
GROUP BY s.attempt_id, s.ip_address, s.username, s.timestamp
HAVING count(*) >= {int(min_failures)}
"""


SUCCESS_AFTER_FAILURES_SQL = success_after_failures_sql(600, 5)


# --------------------------------------------------------------------------- logins from two countries

#: A place reads ('City', 'Country'); a part that holds an apostrophe stands in double quotes.
_PLACE = r"""\A\(('[^']*'|"[^"]*'[^"]*"), ('[^']*'|"[^"]*'[^"]*")\)\z"""


def country_hop_logins(attempts: DataFrame, within_s: int = 3600) -> DataFrame:
    """Successful logins whose account's login directly before, at most ``within_s`` seconds earlier, came from another country.

    Logins without a readable place are left out, so the one before them counts as
    the direct predecessor.
    """
    a = one_per_attempt(attempts, "username", "timestamp", "location", "ip_address", "login_status")
    named = a.where(P.is_success() & F.col("timestamp").isNotNull() & F.col("username").isNotNull() & F.col("location").rlike(_PLACE))
    quoted = F.regexp_extract("location", _PLACE, 2)
    rows = named.select(
        "attempt_id", "username", "timestamp", F.substring(quoted, F.lit(2), F.length(quoted) - 2).alias("country"), "ip_address",
        F.col("attempt_id").alias("_id"), micros("timestamp").alias("_us"),
    )
    scanned = ordered_scan(rows, ["username"], _by_time(), lags=["_id", "country", "ip_address", "_us"])
    gap = F.col("_us") - F.col("_us_prev")
    return scanned.where((F.col("country") != F.col("country_prev")) & (gap <= int(within_s) * MICROS)).select(
        "attempt_id", "username", "timestamp", "country", "ip_address", F.col("_id_prev").alias("previous_id"),
        F.col("country_prev").alias("previous_country"), F.col("ip_address_prev").alias("previous_ip"), (gap / float(MICROS)).alias("gap_seconds"),
    )


_PLACE_TEXT = _PLACE.replace("'", "''")

COUNTRY_HOP_LOGINS_SQL = f"""
WITH a AS (
  SELECT DISTINCT attempt_id, username, timestamp, ip_address, regexp_extract(location, '{_PLACE_TEXT}', 2) AS quoted
  FROM login_attempts
  WHERE login_status = 'success' AND timestamp IS NOT NULL AND username IS NOT NULL AND regexp_matches(location, '{_PLACE_TEXT}')
), p AS (
  SELECT *, quoted[2:-2] AS country, lag(attempt_id) OVER w AS previous_id, lag(quoted[2:-2]) OVER w AS previous_country,
         lag(ip_address) OVER w AS previous_ip, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER w AS gap
  FROM a WINDOW w AS (PARTITION BY username ORDER BY timestamp, attempt_id)
)
SELECT attempt_id, username, timestamp, country, ip_address, previous_id, previous_country, previous_ip, gap / 1e6 AS gap_seconds
FROM p WHERE country <> previous_country AND gap <= 3600000000
"""
