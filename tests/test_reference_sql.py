"""Each job that a SQL statement can state is compared with that statement,
run by DuckDB over the same stored tables, on the regular tables and on the
odd copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from pagemill.operators import dbtables, replies, requests, workspace
from pagemill.streaming import text_pages

from .conftest import assert_same, duck

CASES = {
    "route_modes": (requests.run_route_modes, requests.ROUTE_MODES_SQL),
    "url_slugs": (requests.run_url_slugs, requests.URL_SLUGS_SQL),
    "validate_requests": (requests.run_validate_requests, requests.VALIDATE_REQUESTS_SQL),
    "text_runs": (requests.run_text_runs, requests.TEXT_RUNS_SQL),
    "request_volume_by_tool": (requests.run_request_volume_by_tool, requests.REQUEST_VOLUME_BY_TOOL_SQL),
    "workspace_markdown": (workspace.run_workspace_markdown, workspace.WORKSPACE_MARKDOWN_SQL),
    "create_page_receipts": (lambda spark, folder: text_pages.run_create_page_receipts(spark, folder).drop("ws_page_id", "page_url"),
                             workspace.CREATE_PAGE_RECEIPTS_SQL),
    "block_batches": (workspace.run_block_batches, workspace.BLOCK_BATCHES_SQL),
    "workspace_page_previews": (workspace.run_workspace_page_previews, workspace.WORKSPACE_PAGE_PREVIEWS_SQL),
    "page_block_stats": (workspace.run_page_block_stats, workspace.PAGE_BLOCK_STATS_SQL),
    "get_page_previews": (workspace.run_get_page_previews, workspace.GET_PAGE_PREVIEWS_SQL),
    "text_to_pages": (workspace.run_text_to_pages, workspace.TEXT_TO_PAGES_SQL),
    "append_text_blocks": (workspace.run_append_text_blocks, workspace.APPEND_TEXT_BLOCKS_SQL),
    "page_reads_after_appends": (workspace.run_page_reads_after_appends, workspace.PAGE_READS_AFTER_APPENDS_SQL),
    "workspace_tree": (workspace.run_workspace_tree, workspace.WORKSPACE_TREE_SQL),
    "reply_outcomes_daily": (replies.run_reply_outcomes_daily, replies.REPLY_OUTCOMES_DAILY_SQL),
    "route_failures": (replies.run_route_failures, replies.ROUTE_FAILURES_SQL),
    "reply_texts": (replies.run_reply_texts, replies.REPLY_TEXTS_SQL),
    "column_mapping": (dbtables.run_column_mapping, dbtables.COLUMN_MAPPING_SQL),
    "select_option_counts": (dbtables.run_select_option_counts, dbtables.SELECT_OPTION_COUNTS_SQL),
    "property_fill_rates": (dbtables.run_property_fill_rates, dbtables.PROPERTY_FILL_RATES_SQL),
    "flatten_properties": (dbtables.run_flatten_properties, dbtables.FLATTEN_PROPERTIES_SQL),
    "query_table_rows": (dbtables.run_query_table_rows, dbtables.QUERY_TABLE_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_stored_tables(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), duck(sf_small).execute(sql).df(), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir).execute(sql).df(), name)
