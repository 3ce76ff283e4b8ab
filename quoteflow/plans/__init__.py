"""Pipelines: loading units, downstream stages, backfill, today's run and the cycle."""
