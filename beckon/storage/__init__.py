"""Storage for tables, models and reports on any Hadoop-compatible file system."""
