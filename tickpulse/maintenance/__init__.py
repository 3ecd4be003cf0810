"""Incremental table maintenance: merges, upserts, compaction and backfills."""
