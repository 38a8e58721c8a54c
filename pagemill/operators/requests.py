"""Tool requests: validation, routing, slugs, content runs and delivery metrics.

Requests arrive as delivered; a redelivery is an identical row with the same
``request_id``, so per-request jobs first keep one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C

TOOLS_REQUIRED = {
    "scrape_to_page": (("url", "parent_page_id"), "url and parent_page_id are required"),
    "scrape_quick_to_page": (("url", "parent_page_id"), "url and parent_page_id are required"),
    "scrape_to_table": (("url", "database_id"), "url and database_id are required"),
    "create_page": (("parent_page_id", "title"), "parent_page_id and title are required"),
    "append_blocks": (("page_id", "content"), "page_id and content are required"),
    "query_table": (("database_id",), "database_id is required"),
    "get_page": (("page_id",), "page_id is required"),
}
QUICK_DEFAULT_QUERY = "Extract all main content"
DEEP_DEFAULT_QUERY = "Extract all main content, data, and key information"
RUN_LIMIT = 2000


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def request_error(tool=None):
    """Validation message of a request row, null when it is accepted."""
    tool = F.col("tool") if tool is None else tool
    expr = None
    for name, (fields, message) in TOOLS_REQUIRED.items():
        missing = None
        for f in fields:
            m = ~C.non_empty(F.col(f))
            missing = m if missing is None else (missing | m)
        branch = F.when(missing, F.lit(message))
        expr = (F.when(tool == name, branch)) if expr is None else expr.when(tool == name, branch)
    unknown = F.concat(F.lit("Unknown tool: "), F.coalesce(tool, F.lit("null")))
    known = tool.isin(list(TOOLS_REQUIRED))
    return F.when(tool.isNull() | ~known, unknown).otherwise(expr)


def validate_requests(requests: DataFrame) -> DataFrame:
    df = distinct_requests(requests)
    return df.select("request_id", "tool", request_error().alias("error")) \
        .select("request_id", "tool", F.col("error").isNull().alias("accepted"), "error")


def split_requests(requests: DataFrame):
    """(accepted requests with all fields, rejected requests with their message)."""
    df = distinct_requests(requests).withColumn("error", request_error())
    return df.filter(F.col("error").isNull()).drop("error"), df.filter(F.col("error").isNotNull())


def write_validated(requests: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Keep accepted requests for the tool jobs and quarantine the rejected ones.

    The de-duplicated requests are kept in memory for the two writes and
    released afterwards.
    """
    df = distinct_requests(requests).withColumn("error", request_error()).cache()
    df.filter(F.col("error").isNotNull()).write.mode("append").parquet(quarantine_path)
    df.filter(F.col("error").isNull()).drop("error").write.mode("append").parquet(accepted_path)
    df.unpersist()


def route_modes(requests: DataFrame) -> DataFrame:
    df = distinct_requests(requests.filter(F.col("tool") == "scrape_to_table"))
    quick = F.col("mode").eqNullSafe(F.lit("quick"))
    route = F.when(quick, F.lit("quick")).otherwise(F.lit("deep"))
    default = F.when(quick, F.lit(QUICK_DEFAULT_QUERY)).otherwise(F.lit(DEEP_DEFAULT_QUERY))
    return df.select("request_id", route.alias("route"),
                     F.coalesce(F.nullif(F.col("query"), F.lit("")), default).alias("query_used"))


def url_slugs(requests: DataFrame) -> DataFrame:
    df = distinct_requests(requests.filter(F.col("url").isNotNull()))
    return df.select("request_id", C.url_slug("url").alias("slug"))


def text_runs(requests: DataFrame, size: int = RUN_LIMIT) -> DataFrame:
    df = distinct_requests(requests.filter(F.col("tool").isin("create_page", "append_blocks")))
    runs = C.chunks(F.coalesce(F.col("content"), F.lit("")), size)
    runs = F.when(F.size(runs) == 0, F.array(F.lit(""))).otherwise(runs)
    return df.select("request_id", F.posexplode(runs).alias("pos", "run"))


def _utc_hour(ts):
    hour = 3600 * 10 ** 6
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour)) * F.lit(hour))


def request_volume_by_tool(requests: DataFrame) -> DataFrame:
    """Hourly deliveries, requests, rejections and late arrivals per tool.

    Redeliveries are identical rows, so each row's own validation message is
    its request's message and no join back to validated requests is needed.
    """
    late = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) > F.lit(3600 * 10 ** 6)
    df = requests.select("tool", "request_id", _utc_hour(F.col("submitted_at")).alias("hour"),
                         request_error().isNotNull().alias("rejected"), late.alias("late"))
    # Deliveries of one request collapse to one row first; the hourly counts
    # are then plain counts, with no distinct-aggregate expansion.
    per_request = df.groupBy("tool", "hour", "request_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("rejected").alias("rejected"), F.max("late").alias("late"))
    return per_request.groupBy("tool", "hour").agg(
        F.sum("deliveries").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("rejected"), 1)).alias("n_rejected"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"))


def request_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delay percentiles per tool from a mergeable quantile sketch (rank error 1/accuracy)."""
    df = distinct_requests(requests.select("request_id", "tool", "submitted_at", "received_at"))
    delay = ((F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1000.0)).alias("d")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return df.groupBy("tool").agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q")).select(
        "tool", "n_requests", F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p95_ms"), F.col("q")[2].cast("double").alias("p99_ms"))


def _requests(spark, base):
    return tables.read(spark, base, tables.REQUESTS)


def run_validate_requests(spark, base):
    """Write accepted requests for the tool jobs and rejected ones to a quarantine table; return both."""
    from ..session import scratch_dir
    root = scratch_dir(spark, "validate_requests")
    write_validated(_requests(spark, base), root + "/accepted", root + "/quarantine")
    accepted = spark.read.parquet(root + "/accepted").select(
        "request_id", "tool", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("error"))
    rejected = spark.read.parquet(root + "/quarantine").select(
        "request_id", "tool", F.lit(False).alias("accepted"), "error")
    return accepted.unionByName(rejected)


def run_route_modes(spark, base):
    return route_modes(_requests(spark, base))


def run_url_slugs(spark, base):
    return url_slugs(_requests(spark, base))


def run_text_runs(spark, base):
    return text_runs(_requests(spark, base))


def run_request_volume_by_tool(spark, base):
    return request_volume_by_tool(_requests(spark, base))


def run_request_latency_quantiles(spark, base):
    return request_latency_quantiles(_requests(spark, base))


# Reference SQL (DuckDB, one view per stored table) stating what the jobs
# above return; the tests compare each job with its statement.

ROUTE_MODES_SQL = r"""
SELECT request_id,
       CASE WHEN mode = 'quick' THEN 'quick' ELSE 'deep' END AS route,
       CASE WHEN query IS NOT NULL AND query <> '' THEN query
            WHEN mode = 'quick' THEN 'Extract all main content'
            ELSE 'Extract all main content, data, and key information' END AS query_used
FROM (SELECT DISTINCT request_id, mode, query FROM scrape_requests WHERE tool = 'scrape_to_table')
"""

URL_SLUGS_SQL = r"""
SELECT request_id, CASE WHEN s = '' THEN 'page' ELSE s END AS slug
FROM (SELECT DISTINCT request_id, substr(regexp_replace(url, '[^A-Za-z0-9]+', '_', 'g'), 1, 40) AS s
      FROM scrape_requests WHERE url IS NOT NULL)
"""

REQUEST_ERRORS_SQL = r"""
SELECT DISTINCT request_id, tool, submitted_at, received_at,
  CASE
    WHEN tool IN ('scrape_to_page', 'scrape_quick_to_page') THEN
      CASE WHEN coalesce(url, '') = '' OR coalesce(parent_page_id, '') = '' THEN 'url and parent_page_id are required' END
    WHEN tool = 'scrape_to_table' THEN
      CASE WHEN coalesce(url, '') = '' OR coalesce(database_id, '') = '' THEN 'url and database_id are required' END
    WHEN tool = 'create_page' THEN
      CASE WHEN coalesce(parent_page_id, '') = '' OR coalesce(title, '') = '' THEN 'parent_page_id and title are required' END
    WHEN tool = 'append_blocks' THEN
      CASE WHEN coalesce(page_id, '') = '' OR coalesce(content, '') = '' THEN 'page_id and content are required' END
    WHEN tool = 'query_table' THEN CASE WHEN coalesce(database_id, '') = '' THEN 'database_id is required' END
    WHEN tool = 'get_page' THEN CASE WHEN coalesce(page_id, '') = '' THEN 'page_id is required' END
    ELSE 'Unknown tool: ' || coalesce(tool, 'null')
  END AS error
FROM scrape_requests
"""

VALIDATE_REQUESTS_SQL = r"""
SELECT request_id, tool, error IS NULL AS accepted, error FROM (""" + REQUEST_ERRORS_SQL + r""")
"""

TEXT_RUNS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, coalesce(content, '') AS c FROM scrape_requests
           WHERE tool IN ('create_page', 'append_blocks'))
SELECT request_id, CAST(i AS INTEGER) AS pos, substr(c, i * 2000 + 1, 2000) AS run
FROM (SELECT request_id, c,
             unnest(generate_series(0, greatest(CAST(ceil(length(c) / 2000.0) AS BIGINT) - 1, 0))) AS i FROM r)
"""

REQUEST_VOLUME_BY_TOOL_SQL = r"""
SELECT tool, date_trunc('hour', submitted_at AT TIME ZONE 'UTC') AS hour,
       count(*) AS n_deliveries,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (WHERE error IS NOT NULL) AS n_rejected,
       count(DISTINCT request_id) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600000000) AS n_late
FROM (SELECT r.*, v.error FROM scrape_requests r JOIN (""" + REQUEST_ERRORS_SQL + r""") v USING (request_id))
GROUP BY 1, 2
"""
