"""Structured Streaming jobs. Each takes a session, a source directory and a target directory.

Given a `feed` directory, a job ingests the Parquet files that have landed there since its last run;
with `every`, it runs continuously at that trigger interval. Without a feed, it replays the source
table as a backfill, and later runs process only new rows. Each micro-batch is committed exactly
once, so a job can be stopped safely at any time.
"""
