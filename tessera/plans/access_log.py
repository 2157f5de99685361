"""The data service's access log: parsing, query parameters and ticker demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import add_suffix
from tessera.sources.feeds import LandedFeeds

# English month abbreviations of the log's timestamps.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# A whole log line: host - user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path PROTOCOL" status size
LOG_LINE = (r"^([^ ]+) - ([^ ]+) \[(\d{2}/(?:" + "|".join(MONTHS) + r")/\d{4}:\d{2}:\d{2}:\d{2}) "
            r"([+-]\d{4})\] \"([^ ]+) ([^ ]+) ([^ ]+)\" (\d{3}) (\d+|-)\z")
LOG_GROUPS = ("host", "user_name", "ts_text", "utc_offset", "method", "path", "protocol",
              "status", "size")


def local_time(text):
    """``dd/Mon/yyyy:HH:MM:SS`` as the written wall-clock time (no zone applied).

    Built from its parts, so the session time zone never shifts it; an
    impossible date or time gives NULL.
    """
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 4, 3))
    part = lambda start, length: F.substring(text, start, length).cast("int")
    return F.try_make_timestamp_ntz(part(8, 4), month.cast("int"), part(1, 2), part(13, 2),
                                    part(16, 2), part(19, 2))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Fitting lines split into fields; other lines dropped.

    One match a line: no field holds a space, so the match is rewritten as its fields
    with spaces between them, and a line that comes back unchanged did not fit.
    """
    fields = " ".join(f"${i + 1}" for i in range(len(LOG_GROUPS)))
    rewritten = F.regexp_replace("line", LOG_LINE, fields)
    found = F.transform(F.array(rewritten), lambda r: F.when(r != F.col("line"), F.split(r, " ", -1)))
    fits = lines.select("line_no", F.explode(F.array_compact(found)).alias("f"))
    parts = {name: F.col("f")[i] for i, name in enumerate(LOG_GROUPS)}
    return fits.select(
        "line_no", parts["host"].alias("host"),
        F.when(parts["user_name"] != "-", parts["user_name"]).alias("user_name"),
        local_time(parts["ts_text"]).alias("ts"),
        parts["utc_offset"].alias("utc_offset"), parts["method"].alias("method"),
        parts["path"].alias("path"), parts["protocol"].alias("protocol"),
        parts["status"].cast("int").alias("status"),
        F.when(parts["size"] != "-", parts["size"]).try_cast("long").alias("size"))


def parse_access_log(spark: SparkSession, landing: str) -> DataFrame:
    return parse_lines(LandedFeeds(spark, landing).access_lines)


def query_params(parsed: DataFrame) -> DataFrame:
    """Each piece of each query string: position from 1, param and value (NULL without '=')."""
    has_query = F.instr("path", "?") > 0
    query = F.substring_index(F.col("path"), "?", -1)
    query = F.expr("substring(path, instr(path, '?') + 1)")
    pieces = parsed.filter(has_query).select(
        "line_no", F.posexplode(F.split(query, "&", -1)).alias("pos", "piece"))
    eq = F.instr("piece", "=")
    return (pieces.filter(F.col("piece") != "")
            .select("line_no", (F.col("pos") + 1).cast("int").alias("position"),
                    F.when(eq > 0, F.expr("substring(piece, 1, instr(piece, '=') - 1)"))
                    .otherwise(F.col("piece")).alias("param"),
                    F.when(eq > 0, F.expr("substring(piece, instr(piece, '=') + 1)")).alias("value")))


def url_query_params(spark: SparkSession, landing: str) -> DataFrame:
    return query_params(parse_access_log(spark, landing))


def requested_ticker() -> F.Column:
    """The ticker that a request's ``path`` names by API parameter or company page, else NULL."""
    pieces = F.split(F.expr("substring(path, instr(path, '?') + 1)"), "&", -1)
    first = F.try_element_at(F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == "ticker"), F.lit(1))
    symbol = F.regexp_extract("path", r"^/company/([^/?]+)", 1)
    return (F.when(F.col("path").startswith("/api/prices?"), F.when(first != "ticker", F.substring(first, len("ticker=") + 1, 1 << 30)))
            .when(symbol != "", add_suffix(symbol)))


def ticker_request_counts(spark: SparkSession, landing: str) -> DataFrame:
    named = parse_access_log(spark, landing).select(requested_ticker().alias("ticker"), "status", "ts")
    return named.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= 400).alias("n_errors"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


# ------------------------------------------------------------------ reference SQL
# Access-log jobs as SQL over the landed log (DuckDB dialect), for tests.
_DUCK_LINE = LOG_LINE.replace(r"\d", "[0-9]")

PARSE_ACCESS_LOG_SQL = f"""
WITH fit AS (SELECT line_no, line FROM access_lines WHERE regexp_matches(line, '{_DUCK_LINE}'))
SELECT line_no, regexp_extract(line, '{_DUCK_LINE}', 1) AS host,
       nullif(regexp_extract(line, '{_DUCK_LINE}', 2), '-') AS user_name,
       try_strptime(regexp_extract(line, '{_DUCK_LINE}', 3), '%d/%b/%Y:%H:%M:%S') AS ts,
       regexp_extract(line, '{_DUCK_LINE}', 4) AS utc_offset,
       regexp_extract(line, '{_DUCK_LINE}', 5) AS method,
       regexp_extract(line, '{_DUCK_LINE}', 6) AS path,
       regexp_extract(line, '{_DUCK_LINE}', 7) AS protocol,
       CAST(regexp_extract(line, '{_DUCK_LINE}', 8) AS INTEGER) AS status,
       CAST(nullif(regexp_extract(line, '{_DUCK_LINE}', 9), '-') AS BIGINT) AS size
FROM fit"""

URL_QUERY_PARAMS_SQL = f"""
WITH parsed AS ({PARSE_ACCESS_LOG_SQL}),
q AS (SELECT line_no, string_split(substr(path, strpos(path, '?') + 1), '&') AS pieces
      FROM parsed WHERE strpos(path, '?') > 0),
p AS (SELECT line_no, unnest(pieces) AS piece, unnest(generate_series(1, len(pieces))) AS position FROM q)
SELECT line_no, CAST(position AS INTEGER) AS position,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS param,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS value
FROM p WHERE piece <> ''"""

TICKER_REQUEST_COUNTS_SQL = f"""
WITH parsed AS ({PARSE_ACCESS_LOG_SQL}),
params AS ({URL_QUERY_PARAMS_SQL.replace(f"WITH parsed AS ({PARSE_ACCESS_LOG_SQL}),", "WITH")}),
api AS (
    SELECT p.line_no, arg_min_null(p.value, p.position) AS ticker
    FROM params p JOIN parsed l USING (line_no)
    WHERE split_part(l.path, '?', 1) = '/api/prices' AND p.param = 'ticker'
    GROUP BY p.line_no HAVING arg_min_null(p.value, p.position) IS NOT NULL
), pages AS (
    SELECT line_no, regexp_extract(path, '^/company/([^/?]+)', 1) || '.IS' AS ticker
    FROM parsed WHERE regexp_matches(path, '^/company/[^/?]+')
), named AS (SELECT * FROM api UNION ALL SELECT * FROM pages)
SELECT n.ticker, count(*) AS n_requests, count(*) FILTER (WHERE l.status >= 400) AS n_errors,
       min(l.ts) AS first_ts, max(l.ts) AS last_ts
FROM named n JOIN parsed l USING (line_no) GROUP BY n.ticker"""
