"""pagemill: web-page extraction and workspace publishing as Spark jobs.

Jobs take DataFrames (or a folder of Parquet tables) and return DataFrames:
crawl snapshots become titles, text, links, digests and article results;
crawler and model outputs become ordered workspace blocks; requests become
pages, table rows and receipts.  See the README for the job list.
"""

__all__ = ["session", "tables"]
