"""Structured Streaming jobs: bronze and silver upserts, the item feed, inventory and windows."""
