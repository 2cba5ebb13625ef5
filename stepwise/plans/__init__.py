"""Multi-section jobs: the full report document and KPI history backfills."""
