"""Structured Streaming jobs: sales revenue as syncs arrive, shipment files as
they land, and stockout events as snapshot files stream in. Each keeps its
progress in a checkpoint folder and writes idempotently, so a restart neither
loses nor repeats work."""
