"""Composed jobs: ingestion, silver, gold and the end-to-end run."""
