"""Column expressions that parse raw web-server access-log lines.

A line parses when, from its start, it reads
``IP IDENT USER [TIME ZONE] "REQUEST" STATUS BYTES "REFERER" "AGENT"``
followed by anything; REQUEST is the shortest quoted text that lets the rest
match.  Everything runs as JVM regular expressions inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Access-log line layout: ip, ident, user, [time], "request", status, bytes, "referer", "agent".
LOG_PATTERN = (
    r'^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+-][0-9]{4})\] "(.+?)" '
    r'([0-9]{3}) ([0-9-]+) "([^"]+)" "([^"]+)"'
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _line(line: Column | str) -> Column:
    return F.col(line) if isinstance(line, str) else line


def parses(line: Column | str) -> Column:
    return F.coalesce(_line(line).rlike(LOG_PATTERN), F.lit(False))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``parsed`` and the fields of each ``line``, all captured by one match.

    Adds ``ip``, ``user``, ``status``, ``bytes``, ``request``, ``time``,
    ``referer`` and ``agent`` as text; they mean nothing where ``parsed`` is
    false.  The match is rewritten with line feeds after the fields that cannot
    hold one, and double quotes between the other three, which hold none.
    """
    rewritten = F.regexp_replace("line", LOG_PATTERN + "(?s:.*)", '$1\n$3\n$6\n$7\n$5\n$4"$8"$9')
    parts = lines.withColumns({"parsed": parses("line"), "_plain": F.split(rewritten, "\n", 6)})
    parts = parts.withColumn("_quoted", F.split(F.get("_plain", F.lit(5)), '"'))
    plain = {name: F.get("_plain", F.lit(i)) for i, name in enumerate(["ip", "user", "status", "bytes", "request"])}
    quoted = {name: F.get("_quoted", F.lit(i)) for i, name in enumerate(["time", "referer", "agent"])}
    return parts.withColumns(plain | quoted).drop("_plain", "_quoted")


def request_time(time_text: Column) -> Column:
    return F.try_to_timestamp(F.regexp_replace(time_text, r"\s", " "), F.lit(TIME_FORMAT))


def dash_as_null(c: Column) -> Column:
    return F.when(c == "-", F.lit(None).cast("string")).otherwise(c)
