"""Defects of the stored login table and the typed view the detectors read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions import parsing as P
from authwatch.functions.timefns import seconds_between
from authwatch.operators.dedupe import one_per_attempt
from authwatch.schema import ATTEMPT_COLUMNS

_ATTEMPTS_SQL = P.ATTEMPTS_CTE_SQL
_PORT_INT_SQL = P.PORT_INT_SQL


def cast_login_types(attempts: DataFrame):
    """Type the port of each attempt; return ``(typed, quarantine)``.

    ``typed`` has one row per attempt_id with an integer port (null stays
    null). ``quarantine`` holds the attempts whose port text cannot be read,
    with the id and the text, so they can be fixed upstream rather than lost.
    """
    a = one_per_attempt(attempts)
    bad = P.port_unreadable("port")
    typed = a.where(~bad).select(*[P.port_int("port").alias("port") if c == "port" else F.col(c) for c in ATTEMPT_COLUMNS])
    quarantine = a.where(bad).select("attempt_id", F.col("port").alias("port_text"), F.lit("port_unreadable").alias("reason"))
    return typed, quarantine


CAST_LOGIN_TYPES_SQL = f"""
{_ATTEMPTS_SQL}
SELECT attempt_id, source, timestamp, username, location, ip_address,
       {_PORT_INT_SQL} AS port, protocol, login_status, received_at
FROM a WHERE port IS NULL OR {_PORT_INT_SQL} IS NOT NULL
"""


def repeated_attempts(attempts: DataFrame) -> DataFrame:
    """Attempt ids stored more than once, with their copy count."""
    return (
        attempts.groupBy("attempt_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.min("source").alias("source"),
        )
        .where(F.col("copies") > 1)
    )


REPEATED_ATTEMPTS_SQL = """
SELECT attempt_id, count(*) AS copies, min(received_at) AS first_received, min(source) AS source
FROM login_attempts GROUP BY attempt_id HAVING count(*) > 1
"""


def data_quality_report(attempts: DataFrame) -> DataFrame:
    """One row per defect check with the number of stored rows failing it.

    One scan computes every null, port, status, protocol and lateness count;
    the repeat count needs the number of distinct ids, a second aggregate
    shuffled on the id only.
    """
    checks = [(f"null_{c}", F.col(c).isNull()) for c in ATTEMPT_COLUMNS]
    checks += [
        ("port_unreadable", P.port_unreadable("port")),
        ("status_other", F.col("login_status").isNotNull() & ~F.col("login_status").isin("success", "failure")),
        ("protocol_other", F.col("protocol").isNotNull() & ~F.col("protocol").isin("HTTP", "HTTPS", "FTP", "SSH")),
        ("late_arrival", F.col("timestamp").isNotNull() & (seconds_between("received_at", "timestamp") > 600)),
    ]
    counts = attempts.agg(
        F.count(F.lit(1)).alias("total"),
        F.countDistinct("attempt_id").alias("ids"),
        *[P.count_where(cond).alias(name) for name, cond in checks],
    )
    names = ["repeated_copy"] + [n for n, _ in checks]
    stacked = F.explode(F.array(
        F.struct(F.lit("repeated_copy").alias("check_name"), (F.col("total") - F.col("ids")).alias("row_count")),
        *[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("row_count")) for n in names[1:]],
    ))
    return counts.select(stacked.alias("c"), "total").select("c.check_name", "c.row_count", "total")


DATA_QUALITY_REPORT_SQL = f"""
WITH s AS (
  SELECT count(*) AS total, count(DISTINCT attempt_id) AS ids,
         count(*) FILTER (WHERE attempt_id IS NULL) AS null_attempt_id,
         count(*) FILTER (WHERE source IS NULL) AS null_source,
         count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
         count(*) FILTER (WHERE username IS NULL) AS null_username,
         count(*) FILTER (WHERE location IS NULL) AS null_location,
         count(*) FILTER (WHERE ip_address IS NULL) AS null_ip_address,
         count(*) FILTER (WHERE port IS NULL) AS null_port,
         count(*) FILTER (WHERE protocol IS NULL) AS null_protocol,
         count(*) FILTER (WHERE login_status IS NULL) AS null_login_status,
         count(*) FILTER (WHERE received_at IS NULL) AS null_received_at,
         count(*) FILTER (WHERE port IS NOT NULL AND ({_PORT_INT_SQL}) IS NULL) AS port_unreadable,
         count(*) FILTER (WHERE login_status IS NOT NULL AND login_status NOT IN ('success', 'failure')) AS status_other,
         count(*) FILTER (WHERE protocol IS NOT NULL AND protocol NOT IN ('HTTP', 'HTTPS', 'FTP', 'SSH')) AS protocol_other,
         count(*) FILTER (WHERE timestamp IS NOT NULL AND date_diff('microsecond', timestamp, received_at) > 600000000) AS late_arrival
  FROM login_attempts
)
SELECT check_name, row_count, total FROM s, LATERAL (VALUES
  ('repeated_copy', total - ids), ('null_attempt_id', null_attempt_id), ('null_source', null_source),
  ('null_timestamp', null_timestamp), ('null_username', null_username), ('null_location', null_location),
  ('null_ip_address', null_ip_address), ('null_port', null_port), ('null_protocol', null_protocol),
  ('null_login_status', null_login_status), ('null_received_at', null_received_at),
  ('port_unreadable', port_unreadable), ('status_other', status_other),
  ('protocol_other', protocol_other), ('late_arrival', late_arrival)) AS v(check_name, row_count)
"""
