"""Runnable jobs: each reads the input tables of a folder, runs a plan and returns its result.

Every job is a function ``job(spark, tables_dir, **parameters)``. Jobs whose
work ends in a stored table write it (under ``out_dir`` or a fresh folder in
the session's ``spark.checkpoint.dir``) and return what they read back. New
tables are never written over existing ones: ``out_dir`` must be a new
folder, except for the day- and date-partitioned loads, whose re-runs replace
exactly the partitions they load.
Default parameters describe a typical run over the sample time spans of the
tables: a March 2026 feed, an October 2025 to March 2026 order export and a
January to March 2026 game log.
"""
