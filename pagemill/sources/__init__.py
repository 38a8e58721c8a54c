"""Sources and sinks: stored crawl lookup, crawler output files, the
current-pages table and the workspace page store."""
