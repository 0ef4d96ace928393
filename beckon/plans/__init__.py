"""Batch job definitions.

Each job takes a SparkSession and an input directory (see :class:`beckon.sources.tables.Tables`) and returns a
DataFrame. Jobs that write tables, models or files also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Jobs that can be expressed in SQL have an equivalent query in ``sql/<job>.sql``.
"""
