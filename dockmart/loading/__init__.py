"""Fact table maintenance: incremental loads, restarts, backfills and audits."""
