"""Readers and writers: tables, crawled JSON, label CSV, report CSV, ingest and upsert."""
