"""End-to-end loads: full warehouse rebuild, presentation upsert, incremental and backfill runs."""
