"""Jobs and reports: layout, ingest/aggregate/refresh, audit table, audit import, reports."""
