"""Plain SQL statements of landing audits, for checking the Spark plans (DuckDB)."""

from __future__ import annotations

# Deliveries whose exact content arrived earlier under another path.
REDELIVERED_FILES_SQL = """
WITH f AS (SELECT path, arrived_at, content FROM sale_files WHERE path LIKE '%.csv'),
o AS (SELECT path, arrived_at,
             first_value(path) OVER (PARTITION BY content ORDER BY arrived_at, path) AS original_path FROM f)
SELECT path, arrived_at, original_path FROM o WHERE path <> original_path"""
