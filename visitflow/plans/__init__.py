"""End-to-end jobs: reports from the raw log, daily merges, and the
(spark, store folder) entry points of every query."""
