"""Extraction-model replies: text, parsed results, routing and daily outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..functions import udfs

CREDIT_WORDS = "(?i)credit|insufficient|billing"
CREDIT_NOTE = "Credits low; used free extractor"
FALLBACK_SUMMARY_CHARS = 200


def reply_texts(replies: DataFrame) -> DataFrame:
    return replies.select("request_id", "attempt",
                          C.js_trim(udfs.reply_parts("body")["text"]).alias("text"))


def _result(reply, url):
    """The raw result object of a reply (``udfs.reply_result``), or the raw-text fallback result."""
    fallback = F.to_json(F.struct(
        F.lit(True).alias("success"), F.col(url).alias("title"),
        F.struct(reply["text"].alias("raw")).alias("extracted"),
        C.cut(reply["text"], FALLBACK_SUMMARY_CHARS).alias("summary"),
        F.lit(1).alias("itemCount")), {"ignoreNullFields": "false"})
    return F.coalesce(reply["object"], fallback)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Successful replies as raw result objects, or the raw-text fallback result."""
    df = replies.filter(C.ok_status("http_status")).select("request_id", "attempt", "url", udfs.reply_result("body").alias("r"))
    return df.select("request_id", "attempt", F.col("r.object").isNull().alias("fallback"), _result(F.col("r"), "url").alias("result"))


def last_replies(replies: DataFrame) -> DataFrame:
    """Per request_id the reply with the greatest attempt, ties by latest replied_at."""
    w = Window.partitionBy("request_id").orderBy(F.col("attempt").desc(), F.col("replied_at").desc())
    return replies.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def route_failures(replies: DataFrame) -> DataFrame:
    return route_last(last_replies(replies.select("request_id", "attempt", "http_status", "replied_at", "body")))


def route_last(df: DataFrame) -> DataFrame:
    """Route of each request from its last reply (one row per request_id)."""
    msg = udfs.reply_parts("body")["error_message"]
    return _routes(df.select("request_id", "attempt", "http_status", F.coalesce(msg, F.lit("")).alias("msg")))


def last_outcomes(replies: DataFrame) -> DataFrame:
    """Per request_id the route of its last reply, and the ``result`` of a successful one.

    Replies are parsed before the last ones are picked, so the stage that joins
    them to their requests runs no Python worker for them.
    """
    df = replies.select("request_id", "url", "attempt", "replied_at", "http_status", udfs.reply_result("body").alias("r"))
    df = df.select("request_id", "attempt", "replied_at", "http_status", F.col("r.error_message").alias("msg"),
                   F.when(C.ok_status("http_status"), _result(F.col("r"), "url")).alias("result"))
    return _routes(last_replies(df), "result")


def _routes(df: DataFrame, *more: str) -> DataFrame:
    ok = C.ok_status(F.col("http_status")) & F.col("http_status").isNotNull()
    credit = F.col("msg").rlike(CREDIT_WORDS)
    route = F.when(ok, "model").when(credit, "fallback").otherwise("failed")
    status_text = F.coalesce(F.col("http_status").cast("string"), F.lit("null"))
    error = F.when(~ok & ~credit, F.when(F.col("msg") != "", F.col("msg"))
                   .otherwise(F.concat(F.lit("Extractor HTTP "), status_text)))
    note = F.when(~ok & credit, F.lit(CREDIT_NOTE))
    return df.select("request_id", "attempt", route.alias("route"), note.alias("note"), error.alias("error"), *more)


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 10 ** 6)).cast("int"))


def reply_outcomes_daily(replies: DataFrame) -> DataFrame:
    s = F.col("http_status")
    cls = (F.when((s >= 200) & (s <= 299), "2xx").when((s >= 400) & (s <= 499), "4xx")
           .when((s >= 500) & (s <= 599), "5xx").otherwise("other"))
    df = replies.select(_utc_day(F.col("replied_at")).alias("day"), cls.alias("status_class"), "request_id",
                        F.col("body").isNull().alias("null_body"))
    return df.groupBy("day", "status_class").agg(
        F.count(F.lit(1)).alias("n_replies"), F.countDistinct("request_id").alias("n_requests"),
        F.count(F.when(F.col("null_body"), 1)).alias("n_null_body"))


def _replies(spark, base):
    return tables.read(spark, base, tables.REPLIES)


def run_reply_texts(spark, base):
    return reply_texts(_replies(spark, base))


def run_parse_replies(spark, base):
    return parse_replies(_replies(spark, base))


def run_route_failures(spark, base):
    return route_failures(_replies(spark, base))


def run_reply_outcomes_daily(spark, base):
    return reply_outcomes_daily(_replies(spark, base))


# Reference SQL (DuckDB, one view per stored table) stating what the jobs
# above return; the tests compare each job with its statement.

REPLY_OUTCOMES_DAILY_SQL = r"""
SELECT CAST(replied_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN http_status BETWEEN 200 AND 299 THEN '2xx'
            WHEN http_status BETWEEN 400 AND 499 THEN '4xx'
            WHEN http_status BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END AS status_class,
       count(*) AS n_replies, count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (WHERE body IS NULL) AS n_null_body
FROM model_replies GROUP BY 1, 2
"""

ROUTE_FAILURES_SQL = r"""
WITH d AS (SELECT DISTINCT request_id, attempt, http_status, replied_at, body FROM model_replies),
last AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, replied_at DESC) = 1),
m AS (SELECT request_id, attempt, http_status,
             CASE WHEN body IS NOT NULL AND json_valid(body)
                  THEN coalesce(json_extract_string(body, '$.error.message'), '') ELSE '' END AS msg FROM last),
c AS (SELECT *, http_status BETWEEN 200 AND 299 AS ok,
             regexp_matches(lower(msg), 'credit|insufficient|billing') AS credits FROM m)
SELECT request_id, attempt,
       CASE WHEN ok THEN 'model' WHEN credits THEN 'fallback' ELSE 'failed' END AS route,
       CASE WHEN NOT ok AND credits THEN 'Credits low; used free extractor' END AS note,
       CASE WHEN ok OR credits THEN NULL WHEN msg <> '' THEN msg
            ELSE 'Extractor HTTP ' || CAST(http_status AS VARCHAR) END AS error
FROM c
"""

REPLY_TEXTS_SQL = r"""
SELECT request_id, attempt,
  regexp_replace(coalesce(
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.content') = 'ARRAY'
         THEN array_to_string(list_transform(json_extract(body, '$.content[*]'),
              lambda c: CASE WHEN json_type(c, '$.text') = 'VARCHAR' THEN json_extract_string(c, '$.text') ELSE '' END),
              '') END, ''),
    '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$',
    '', 'g') AS text
FROM model_replies
"""
