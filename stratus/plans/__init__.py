"""Composed jobs: loads, backfills, exports and table rewrites, with their write protocols."""
