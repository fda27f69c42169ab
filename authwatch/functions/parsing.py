"""Column expressions that read and normalise raw login fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from authwatch.schema import COMMON_USERNAMES, PROTOCOL_PORTS

# A readable port: digits, optionally followed by ".0", after trimming blanks.
_PORT_PATTERN = r"^[0-9]+(\.0)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def port_text(col="port") -> Column:
    """The port text with surrounding blanks removed."""
    return F.trim(_c(col))


def port_readable(col="port") -> Column:
    """True when the port text is null-free and reads as an integer port.

    Null input gives null; callers decide whether null counts as readable.
    """
    text = port_text(col)
    digits = F.regexp_replace(text, r"\.0$", "")
    return text.rlike(_PORT_PATTERN) & digits.try_cast("int").isNotNull()


def port_int(col="port") -> Column:
    """The port as an integer; null for null or unreadable text."""
    text = port_text(col)
    digits = F.regexp_replace(text, r"\.0$", "")
    return F.when(text.rlike(_PORT_PATTERN), digits.try_cast("int"))


def port_unreadable(col="port") -> Column:
    """True for non-null port text that does not read as an integer."""
    return _c(col).isNotNull() & ~F.coalesce(port_readable(col), F.lit(False))


def norm_name(col="username") -> Column:
    """Username compared without case or surrounding blanks."""
    return F.lower(F.trim(_c(col)))


def norm_protocol(col="protocol") -> Column:
    """Protocol compared without case or surrounding blanks."""
    return F.upper(F.trim(_c(col)))


def is_common_name(col="username") -> Column:
    return norm_name(col).isin(*COMMON_USERNAMES)


def is_failure(col="login_status") -> Column:
    """Exactly 'failure'; other case or other text is not a failure."""
    return F.coalesce(_c(col) == F.lit("failure"), F.lit(False))


def is_success(col="login_status") -> Column:
    return F.coalesce(_c(col) == F.lit("success"), F.lit(False))


def standard_port(protocol_col) -> Column:
    """Standard port of an (already normalised) protocol name, else null."""
    expr = F.lit(None).cast("int")
    for name, port in PROTOCOL_PORTS.items():
        expr = F.when(_c(protocol_col) == name, F.lit(port)).otherwise(expr)
    return expr


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (0 when none)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


# DuckDB counterparts of the rules above, for the reference SQL of each query.
ATTEMPTS_CTE_SQL = "WITH a AS (SELECT DISTINCT * FROM login_attempts)"
PORT_INT_SQL = (
    "CASE WHEN regexp_full_match(trim(port), '[0-9]+(\\.0)?') "
    "THEN TRY_CAST(regexp_replace(trim(port), '\\.0$', '') AS INTEGER) END"
)
