"""Workspace tables ("databases"): column mapping, flattened properties, fill
rates, select options, filtered reads and table queries.

Stored rows hold a ``properties`` map from property name to the property's
JSON object, which Spark's own JSON functions turn into text or typed values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..functions import properties as P
from ..functions import udfs
from . import requests as R

SUMMARY_NAMES = "(?i)summary|desc|note"
DEFAULT_TITLE_COLUMN = "Name"
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100


def _first(cond, value="prop_name"):
    return F.min(F.when(cond, F.struct("prop_pos", value)))[value]


def column_mapping(schemas: DataFrame) -> DataFrame:
    """Per table: the columns that receive a scraped page's title, URL and summary."""
    s = schemas.dropDuplicates(["database_id", "prop_pos"])
    kind = F.col("prop_kind")
    return s.groupBy("database_id").agg(
        F.coalesce(_first(kind == "title"), F.lit(DEFAULT_TITLE_COLUMN)).alias("title_column"),
        _first(kind == "url").alias("url_column"),
        _first((kind == "rich_text") & F.col("prop_name").rlike(SUMMARY_NAMES)).alias("summary_column"))


def flatten_properties(rows: DataFrame) -> DataFrame:
    """One row per stored row and property: kind and flattened text value."""
    json = F.col("json")
    return rows.select("row_id", "database_id", F.explode("properties").alias("prop_name", "json")) \
        .select("row_id", "database_id", "prop_name", P.property_kind(json).alias("kind"), P.property_text(json).alias("value"))


def typed_rows(rows: DataFrame, schemas: DataFrame, database_id: str) -> DataFrame:
    """One table's rows with a typed column for every declared property.

    Columns of the stored row come first; the others lie in the struct
    ``props``, by the names in ``schemas``, so a filter such as
    ``props.Price > 10`` compares numbers and runs in the scan's own stage.
    Of two properties of one name the first counts; kinds that are not known
    are text.
    """
    declared = {}
    for r in schemas.filter(F.col("database_id") == database_id).orderBy("prop_pos").select("prop_name", "prop_kind").collect():
        declared.setdefault(r.prop_name, r.prop_kind)
    value = lambda name, kind: P.typed_property(F.col("properties")[name], kind) if kind in P.TYPED else P.property_text(F.col("properties")[name])
    props = F.struct(*[value(name, kind).alias(name) for name, kind in declared.items()]) if declared else F.lit(None).alias("props")
    return rows.filter(F.col("database_id") == database_id).select("row_id", "url", "created_at", props.alias("props"))


def property_fill_rates(schemas: DataFrame, rows: DataFrame) -> DataFrame:
    declared = schemas.select("database_id", "prop_name").distinct()
    n_rows = rows.groupBy("database_id").agg(F.count(F.lit(1)).alias("n_rows"))
    filled = flatten_properties(rows).filter(C.non_empty("value")) \
        .groupBy("database_id", "prop_name").agg(F.count(F.lit(1)).alias("n_filled"))
    df = declared.join(n_rows, "database_id", "left").join(filled, ["database_id", "prop_name"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    k = F.coalesce(F.col("n_filled"), F.lit(0))
    return df.select("database_id", "prop_name", n.alias("n_rows"), k.alias("n_filled"),
                     F.when(n > 0, k / n).alias("fill_rate"))


def select_option_counts(rows: DataFrame) -> DataFrame:
    df = rows.select("database_id", F.explode("properties").alias("prop_name", "json"))
    df = df.filter(P.property_kind(F.col("json")) == "select")
    return df.groupBy("database_id", "prop_name", P.property_text(F.col("json")).alias("option")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def _texts() -> Column:
    """A row's ``properties`` with every property as text."""
    return F.transform_values("properties", lambda _, json: P.property_text(json))


def filter_table_rows(rows: DataFrame, predicate: Column | str | None = None,
                      stored_predicate: Column | str | None = None) -> DataFrame:
    """Rows of workspace tables that satisfy the filters, properties flattened to text.

    ``stored_predicate`` is a Spark Column or SQL expression over the stored
    row columns (row_id, database_id, url, created_at); it is applied before
    anything else, so it reaches the Parquet scan.  ``predicate`` may also
    use ``props``, a map from property name to flattened text, and is
    applied after flattening.  Properties are flattened within each row, so
    the job needs no shuffle.  One output row per matching row and property.
    """
    if stored_predicate is not None:
        rows = rows.filter(stored_predicate)
    wide = rows.select("row_id", "database_id", "url", "created_at", _texts().alias("props"))
    if predicate is not None:
        wide = wide.filter(predicate)
    return wide.select("row_id", "database_id", "url", "created_at", F.explode_outer("props").alias("prop_name", "value"))


def page_limit(page_size):
    """Rows a table query returns: min(page_size, 100); null or 0 means 20; negative none."""
    return (F.when(page_size.isNull() | (page_size == 0), F.lit(DEFAULT_PAGE_SIZE))
            .when(page_size < 0, F.lit(0)).otherwise(F.least(page_size, F.lit(MAX_PAGE_SIZE))))


def query_table_rows(requests: DataFrame, rows: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Each table query's first matching rows by row_id, properties flattened, with the count returned.

    ``predicate`` is a filter as in ``filter_table_rows``: it may use the
    stored columns and ``props``, and is applied before the limit.  Only rows
    of requested tables are read.  They are ranked per table with a window
    limited to the largest page size, which Spark applies per partition before
    the shuffle, so a table holding most rows still sends at most 100 rows per
    map task.  Each row is flattened once, before it meets the requests.
    """
    reqs = R.distinct_requests(requests.filter((F.col("tool") == "query_table") & C.non_empty("database_id"))) \
        .select("request_id", "database_id", page_limit(F.col("page_size")).alias("n"))
    asked = rows.join(reqs.select("database_id").distinct(), "database_id", "left_semi")
    if predicate is not None:
        asked = asked.withColumn("props", _texts()).filter(predicate)
    w = Window.partitionBy("database_id").orderBy("row_id")
    ranked = asked.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= MAX_PAGE_SIZE)
    if predicate is None:
        ranked = ranked.withColumn("props", _texts())
    picked = reqs.join(ranked.select("database_id", "row_id", "url", "props", "rn"), "database_id").filter(F.col("rn") <= F.col("n"))
    counted = picked.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("request_id")).cast("int"))
    return counted.select("request_id", "row_id", F.col("url").alias("row_url"),
                          F.explode("props").alias("prop_name", "value"), "n_rows")


def filtered_table_answers(requests: DataFrame, rows: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """One answer per table query: its first matching rows as a JSON array, and their number.

    ``predicate`` may use the stored columns of a row; it is applied before
    the limit.  At most 100 rows per table are kept and turned into JSON, once
    each, before they meet the requests.  Queries without a match get an empty
    array.
    """
    reqs = R.distinct_requests(requests.filter((F.col("tool") == "query_table") & C.non_empty("database_id"))) \
        .select("request_id", "database_id", page_limit(F.col("page_size")).alias("n"))
    asked = rows.join(reqs.select("database_id").distinct(), "database_id", "left_semi")
    asked = asked if predicate is None else asked.filter(predicate)
    w = Window.partitionBy("database_id").orderBy("row_id")
    first = asked.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= MAX_PAGE_SIZE)
    head = F.to_json(F.struct(F.col("row_id").alias("id"), "url"), {"ignoreNullFields": "false"})
    item = F.concat(F.expr("substring(head, 1, length(head) - 1)"), F.lit(',"properties":'), "properties", F.lit("}"))
    items = first.select("database_id", "rn", head.alias("head"), udfs.answer_properties("properties").alias("properties")) \
        .groupBy("database_id").agg(F.array_sort(F.collect_list(F.struct("rn", item.alias("item")))).alias("items"))
    found = F.coalesce(F.slice("items", 1, F.col("n")), F.array().cast("array<struct<rn:int,item:string>>"))
    return reqs.join(items, "database_id", "left").select(
        "request_id", F.size(found).alias("n_rows"),
        F.concat(F.lit("["), F.array_join(F.transform(found, lambda i: i["item"]), ","), F.lit("]")).alias("rows"))


def rejected_table_queries(requests: DataFrame) -> DataFrame:
    df = R.distinct_requests(requests.filter(F.col("tool") == "query_table"))
    return df.filter(~C.non_empty("database_id")).select("request_id", F.lit("database_id is required").alias("error"))


def run_filtered_table_answers(spark, base):
    """Answers with the rows whose select property 'Status' is 'Done'."""
    status = F.col("properties")["Status"]
    done = (F.get_json_object(status, "$.type") == "select") & (F.get_json_object(status, "$.select.name") == "Done")
    return filtered_table_answers(tables.read(spark, base, tables.REQUESTS), tables.read(spark, base, tables.DB_ROWS), done)


def run_column_mapping(spark, base):
    return column_mapping(tables.read(spark, base, tables.DB_SCHEMAS))


def run_flatten_properties(spark, base):
    return flatten_properties(tables.read(spark, base, tables.DB_ROWS))


def run_property_fill_rates(spark, base):
    return property_fill_rates(tables.read(spark, base, tables.DB_SCHEMAS), tables.read(spark, base, tables.DB_ROWS))


def run_select_option_counts(spark, base):
    return select_option_counts(tables.read(spark, base, tables.DB_ROWS))


def run_filter_table_rows(spark, base):
    """Rows created in April 2026 or later whose title-like property is filled."""
    recent = F.col("created_at") >= F.lit(dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    titled = F.coalesce(F.col("props")["Name"], F.col("props")["Title"], F.col("props")["Headline"], F.lit("")) != ""
    return filter_table_rows(tables.read(spark, base, tables.DB_ROWS), titled, stored_predicate=recent)


def run_query_table_rows(spark, base):
    """Quarantine table queries without a table id; answer the others."""
    from ..session import scratch_dir
    requests = tables.read(spark, base, tables.REQUESTS)
    rejected_table_queries(requests).write.mode("append").parquet(scratch_dir(spark, "query_table_rows") + "/quarantine")
    return query_table_rows(requests, tables.read(spark, base, tables.DB_ROWS))


# Reference SQL (DuckDB, one view per stored table) stating what the jobs
# above return; the tests compare each job with its statement.

COLUMN_MAPPING_SQL = r"""
WITH s AS (SELECT DISTINCT database_id, prop_pos, prop_name, prop_kind FROM db_schemas)
SELECT database_id,
       coalesce(arg_min(prop_name, prop_pos) FILTER (WHERE prop_kind = 'title'), 'Name') AS title_column,
       arg_min(prop_name, prop_pos) FILTER (WHERE prop_kind = 'url') AS url_column,
       arg_min(prop_name, prop_pos) FILTER (WHERE prop_kind = 'rich_text'
                                            AND regexp_matches(lower(prop_name), 'summary|desc|note')) AS summary_column
FROM s GROUP BY database_id
"""

SELECT_OPTION_COUNTS_SQL = r"""
WITH e AS (SELECT database_id, unnest(map_entries(properties)) AS e FROM db_rows),
j AS (SELECT database_id, e.key AS prop_name, e.value AS v FROM e WHERE json_valid(e.value))
SELECT database_id, prop_name, json_extract_string(v, '$.select.name') AS option, count(*) AS n_rows
FROM j WHERE json_extract_string(v, '$.type') = 'select'
GROUP BY 1, 2, 3
"""

PROPERTY_FILL_RATES_SQL = r"""
WITH e AS (SELECT database_id, unnest(map_entries(properties)) AS e FROM db_rows),
p AS (SELECT database_id, e.key AS prop_name, e.value AS v FROM e),
k AS (SELECT database_id, prop_name, v, coalesce(json_valid(v) AND json_type(v) = 'OBJECT', false) AS is_object,
             CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.type') END AS kind
      FROM p),
val AS (SELECT database_id, prop_name,
  CASE
    WHEN NOT is_object THEN NULL
    WHEN kind = 'title' THEN
      CASE WHEN json_type(v, '$.title') = 'NULL' THEN NULL
           ELSE coalesce(array_to_string(list_transform(json_extract_string(v, '$.title[*].plain_text'),
                                                        lambda x: coalesce(x, '')), ''), '') END
    WHEN kind = 'rich_text' THEN
      CASE WHEN json_type(v, '$.rich_text') = 'NULL' THEN NULL
           ELSE coalesce(array_to_string(list_transform(json_extract_string(v, '$.rich_text[*].plain_text'),
                                                        lambda x: coalesce(x, '')), ''), '') END
    WHEN kind = 'url' THEN json_extract_string(v, '$.url')
    WHEN kind = 'number' THEN json_extract_string(v, '$.number')
    WHEN kind = 'select' THEN json_extract_string(v, '$.select.name')
    WHEN kind = 'date' THEN json_extract_string(v, '$.date.start')
    ELSE v END AS value
  FROM k),
filled AS (SELECT database_id, prop_name, count(*) AS n_filled FROM val
           WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2),
n AS (SELECT database_id, count(*) AS n_rows FROM db_rows GROUP BY 1),
d AS (SELECT DISTINCT database_id, prop_name FROM db_schemas)
SELECT d.database_id, d.prop_name, coalesce(n.n_rows, 0) AS n_rows, coalesce(f.n_filled, 0) AS n_filled,
       CASE WHEN coalesce(n.n_rows, 0) > 0 THEN coalesce(f.n_filled, 0) / n.n_rows END AS fill_rate
FROM d LEFT JOIN n USING (database_id) LEFT JOIN filled f USING (database_id, prop_name)
"""

FLATTEN_PROPERTIES_SQL = r"""
WITH e AS (SELECT row_id, database_id, unnest(map_entries(properties)) AS e FROM db_rows),
k AS (SELECT row_id, database_id, e.key AS prop_name, e.value AS v,
             coalesce(json_valid(e.value) AND json_type(e.value) = 'OBJECT', false) AS is_object,
             CASE WHEN json_valid(e.value) AND json_type(e.value) = 'OBJECT'
                  THEN json_extract_string(e.value, '$.type') END AS kind
      FROM e)
SELECT row_id, database_id, prop_name, kind,
  CASE
    WHEN NOT is_object THEN NULL
    WHEN kind = 'title' THEN
      CASE WHEN json_type(v, '$.title') = 'NULL' THEN NULL
           ELSE coalesce(array_to_string(list_transform(json_extract_string(v, '$.title[*].plain_text'),
                                                        lambda x: coalesce(x, '')), ''), '') END
    WHEN kind = 'rich_text' THEN
      CASE WHEN json_type(v, '$.rich_text') = 'NULL' THEN NULL
           ELSE coalesce(array_to_string(list_transform(json_extract_string(v, '$.rich_text[*].plain_text'),
                                                        lambda x: coalesce(x, '')), ''), '') END
    WHEN kind = 'url' THEN json_extract_string(v, '$.url')
    WHEN kind = 'number' THEN json_extract_string(v, '$.number')
    WHEN kind = 'select' THEN json_extract_string(v, '$.select.name')
    WHEN kind = 'date' THEN json_extract_string(v, '$.date.start')
    ELSE CAST(json(v) AS VARCHAR) END AS value
FROM k
"""

QUERY_TABLE_ROWS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, database_id, page_size FROM scrape_requests
           WHERE tool = 'query_table' AND coalesce(database_id, '') <> ''),
lim AS (SELECT request_id, database_id,
               CASE WHEN page_size IS NULL OR page_size = 0 THEN 20 WHEN page_size < 0 THEN 0
                    ELSE least(page_size, 100) END AS n FROM r),
ranked AS (SELECT row_id, database_id, url, row_number() OVER (PARTITION BY database_id ORDER BY row_id) AS rn
           FROM db_rows),
picked AS (SELECT l.request_id, k.row_id, k.url AS row_url, count(*) OVER (PARTITION BY l.request_id) AS n_rows
           FROM lim l JOIN ranked k ON k.database_id = l.database_id AND k.rn <= l.n),
flat AS (""" + FLATTEN_PROPERTIES_SQL + r""")
SELECT p.request_id, p.row_id, p.row_url, f.prop_name, f.value, CAST(p.n_rows AS INTEGER) AS n_rows
FROM picked p JOIN flat f ON f.row_id = p.row_id
"""
