"""Data sources and sinks: workbooks, folder-backed tables, the Spark catalog and SQL databases."""
