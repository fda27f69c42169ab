"""Parse delivered login CSV files, already split into lines, into a typed login table.

Files carry a header whose names vary, so the seven fields are bound by
position only. Parsing uses Spark's CSV reader for a single column
(``from_csv``) with doubled quotes inside quoted fields; only empty fields
become null, so text such as ``null`` or ``NA`` (a plausible attacker
username) is kept as sent. Lines that do not parse go to a quarantine table
with a reason instead of failing the job.

A file resent under ``<name>_retry.csv`` is skipped when ``<name>.csv`` was
delivered too. All work is column expressions plus one anti-join on file
names, so it runs in a single pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.parsing import port_int, port_unreadable
from authwatch.schema import LOGIN_FIELDS

_FIELDS_DDL = ", ".join(f"{name} STRING" for name in LOGIN_FIELDS)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# A quoted field with doubled quotes inside; removing these leaves only separators
# that split fields. Possessive, so that very long fields don't exhaust the stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_PORT = r"^-?[0-9]+(\.0)?$"

TYPED_COLUMNS = ["file_name", "line_no", "source", *LOGIN_FIELDS]


def source_of(file_name: Column) -> Column:
    return (
        F.when(file_name.startswith("benign_logs_"), F.lit("benign"))
        .when(file_name.startswith("brute_force_"), F.lit("attack"))
    )


def _field_count(line: Column) -> Column:
    bare = F.regexp_replace(line, _QUOTED, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def _unbalanced(line: Column) -> Column:
    return F.regexp_replace(line, _QUOTED, "").contains('"')


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def delivered_lines(lines: DataFrame, known_files: DataFrame | None = None) -> DataFrame:
    """Lines of the files to read: resent copies dropped when the original is present.

    ``known_files`` (a ``file_name`` column) lists every file delivered so far;
    by default, the files of ``lines`` itself.
    """
    names = known_files if known_files is not None else lines.select("file_name").distinct()
    base = F.regexp_replace(F.col("file_name"), r"_retry\.csv$", ".csv")
    retried = names.where(F.col("file_name") != base).select("file_name", base.alias("_base"))
    shadowed = retried.join(names.select(F.col("file_name").alias("_base")), "_base").select("file_name")
    return lines.join(shadowed, "file_name", "left_anti")


def parse_login_lines(lines: DataFrame, known_files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) from ``(file_name, line_no, line)``.

    Typed rows keep file_name and line_no for lineage. Quarantine rows hold
    file_name, line_no, line and reason.
    """
    return typed_and_quarantine(checked_lines(lines, known_files))


def typed_and_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two tables of :func:`parse_login_lines` from what :func:`checked_lines` gives."""
    typed = checked.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return typed, quarantine


def checked_lines(lines: DataFrame, known_files: DataFrame | None = None) -> DataFrame:
    """Each delivered line with its fields and, if it doesn't parse, the ``reason``."""
    body = delivered_lines(lines, known_files).where((F.col("line_no") != 1) & (F.col("line") != ""))
    parsed = body.select(
        "file_name", "line_no", "line",
        source_of(F.col("file_name")).alias("source"),
        _field_count(F.col("line")).alias("_nf"),
        _unbalanced(F.col("line")).alias("_open"),
        F.from_csv(F.col("line"), _FIELDS_DDL, _CSV_OPTIONS).alias("_f"),
    )
    fields = {name: _blank_to_null(F.col(f"_f.{name}")) for name in LOGIN_FIELDS}
    ts_text = fields["timestamp"]
    port_text = fields["port"]
    ts = F.when(ts_text.rlike(_TIME), ts_text.try_cast("timestamp_ntz"))
    port = F.regexp_replace(port_text, r"\.0$", "").try_cast("int")
    reason = (
        F.when(F.col("source").isNull(), F.lit("unknown_file"))
        .when(F.col("_open"), F.lit("unbalanced_quote"))
        .when(F.col("_nf") != len(LOGIN_FIELDS), F.lit("field_count"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(port_text.isNotNull() & (~port_text.rlike(_PORT) | port.isNull()), F.lit("bad_port"))
    )
    return parsed.select(
        "file_name", "line_no", "line", "source", reason.alias("reason"),
        ts.alias("timestamp"), *[fields[n].alias(n) for n in LOGIN_FIELDS if n not in ("timestamp", "port")],
        port.alias("port"),
    )


def login_records(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """The records of the headed CSV files below ``path``: the seven fields bound by position, as text.

    A quoted field may hold line breaks, commas, doubled quotes and blanks at its
    edges, and comes back exactly; empty fields are null. ``broken`` has the text of
    a record with too few or too many fields, else null. ``source`` is the feed,
    by default as the file's name tells, or null. A record may span lines, so each
    file is read by one task; deliver feeds as many files rather than one.
    """
    options = dict(header=True, enforceSchema=True, multiLine=True, lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
    rows = spark.read.options(**options, **_CSV_OPTIONS, columnNameOfCorruptRecord="broken").schema(f"{_FIELDS_DDL}, broken STRING").csv(path)
    feed = F.lit(source) if source else source_of(F.element_at(F.split(F.input_file_name(), "/"), -1))
    return rows.select(feed.alias("source"), *[_blank_to_null(F.col(c)).alias(c) for c in LOGIN_FIELDS], "broken")


def read_login_files(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """:func:`login_records` as login rows: ``timestamp`` typed, null if unreadable; the other fields stay text."""
    return login_records(spark, path, source).select("source", F.col("timestamp").try_cast("timestamp_ntz").alias("timestamp"), *LOGIN_FIELDS[1:])


def load_login_files(spark: SparkSession, feeds: dict[str, str], folder: str) -> DataFrame:
    """Load the CSV files of each feed, given as source and path, into one typed login table below ``folder``.

    Records with a wrong number of fields, an unreadable time or an unreadable port
    go to a quarantine table beside it, with the reason. Equal records all stay.
    """
    parts = [login_records(spark, path, source) for source, path in feeds.items()]
    records = parts[0]
    for part in parts[1:]:
        records = records.unionAll(part)
    time = F.when(F.col("timestamp").rlike(_TIME), F.col("timestamp").try_cast("timestamp_ntz"))
    reason = (
        F.when(F.col("broken").isNotNull(), "field_count")
        .when(F.col("timestamp").isNotNull() & time.isNull(), "bad_timestamp")
        .when(port_unreadable("port"), "bad_port")
    )
    checked = records.withColumn("reason", reason)
    typed = {"timestamp": time, "port": port_int("port")}
    paths = write_ingest(
        checked.where("reason is null").select("source", *[typed.get(c, F.col(c)).alias(c) for c in LOGIN_FIELDS]),
        checked.where("reason is not null").select("source", *LOGIN_FIELDS, "broken", "reason"),
        folder,
    )
    return spark.read.parquet(paths["typed"])


def write_ingest(typed: DataFrame, quarantine: DataFrame, folder: str) -> dict:
    """Write the typed table and the quarantine below ``folder``; returns both paths."""
    paths = {"typed": f"{folder.rstrip('/')}/login_table", "quarantine": f"{folder.rstrip('/')}/quarantine"}
    typed.write.mode("overwrite").parquet(paths["typed"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    return paths
