"""Reference SQL (DuckDB dialect) for warehouse jobs whose result is stated by the
keyed table alone."""

# The whole keyed table, as the export reads back.
EXPORT_ALL_SQL = "SELECT * FROM stored_videos"

# Rows of the default export range.
EXPORT_RANGE_SQL = """
SELECT * FROM stored_videos
WHERE updated_at BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
"""

# Columns of the warehouse table.
DESCRIBE_SQL = """
SELECT * FROM (VALUES
    (1, 'video_id', 'string', false), (2, 'title', 'string', false),
    (3, 'views', 'bigint', false), (4, 'comments', 'bigint', false),
    (5, 'likes', 'bigint', false), (6, 'updated_at', 'date', true))
    AS t(position, col_name, data_type, is_partition)
"""

# Tables of the default warehouse database.
DATABASE_SQL = """
SELECT * FROM (VALUES ('video_warehouse', 'video_stats', true))
    AS t(database, table_name, is_external)
"""

# How the default warehouse table is stored, but for its folder, which each run chooses.
STORAGE_SQL = """
SELECT 'video_warehouse' AS database, 'video_stats' AS table_name, 'EXTERNAL' AS table_type,
       ',' AS field_separator, 'updated_at' AS partition_column,
       count(DISTINCT regexp_extract(file_path, 'updated_at=([^/]*)/', 1)) AS partitions
FROM export_lines
"""
