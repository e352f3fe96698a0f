"""End-to-end jobs and reports, each a function of ``(spark, root)`` over a folder of tables."""
