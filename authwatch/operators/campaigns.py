"""Distributed campaigns: addresses linked by failing on the same username in the same window.

The links form a graph whose connected components are the campaigns. Rather
than emitting every pair of addresses that share a (username, window) - which
is quadratic in a busy window - each (username, window) is kept as a hub node
joined to its addresses. Components then come from min-label propagation on
this bipartite graph: hubs take the smallest label of their addresses, and
addresses the smallest label of their hubs, followed by one pointer jump
(an address adopts its label's own label), which shortens long chains.
Both steps are aggregations with map-side combining, so a hub with many
addresses or an address in many hubs is never collected into one place. Each
round's labels are checkpointed to the shared work folder so the lineage stays
short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions import parsing as P
from authwatch.functions.timefns import window_start_micros
from authwatch.operators.dedupe import one_per_attempt
from authwatch.session import work_dir


def hub_edges(attempts: DataFrame, width_s: int = 300) -> DataFrame:
    """Distinct (ip_address, username, window) of failures with all three known."""
    a = one_per_attempt(attempts, "ip_address", "username", "timestamp", "login_status")
    f = a.where(
        P.is_failure() & F.col("timestamp").isNotNull() & F.col("ip_address").isNotNull() & F.col("username").isNotNull()
    )
    return f.select("ip_address", "username", window_start_micros("timestamp", width_s).alias("_ws")).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """(ip_address, label): the smallest address of each address's component."""
    work_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("ip_address").distinct().withColumn("label", F.col("ip_address")).checkpoint(eager=True)
    while True:
        hub = edges.join(labels, "ip_address").groupBy("username", "_ws").agg(F.min("label").alias("_hl"))
        spread = edges.join(hub, ["username", "_ws"]).groupBy("ip_address").agg(F.min("_hl").alias("label"))
        jumped = (
            spread.join(spread.select(F.col("ip_address").alias("label"), F.col("label").alias("_ll")), "label", "left")
            .select("ip_address", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))
        ).checkpoint(eager=True)
        changed = (
            jumped.alias("n").join(labels.alias("o"), "ip_address")
            .where(F.col("n.label") < F.col("o.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels


def distributed_attack_groups(attempts: DataFrame, width_s: int = 300) -> DataFrame:
    """Every failing address with its group id (smallest member address) and group size."""
    labels = connected_groups(hub_edges(attempts, width_s))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "ip_address", F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )


def distributed_attack_groups_sql(width_s: int = 300) -> str:
    return f"""
WITH RECURSIVE a AS (SELECT DISTINCT * FROM login_attempts), e AS (
  SELECT DISTINCT ip_address, username, time_bucket(INTERVAL {int(width_s)} SECOND, timestamp) AS ws FROM a
  WHERE login_status = 'failure' AND timestamp IS NOT NULL AND ip_address IS NOT NULL AND username IS NOT NULL
), pairs AS (
  SELECT DISTINCT x.ip_address AS src, y.ip_address AS dst FROM e x JOIN e y USING (username, ws)
), reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
)
SELECT src AS ip_address, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src
"""


DISTRIBUTED_ATTACK_GROUPS_SQL = distributed_attack_groups_sql(300)
