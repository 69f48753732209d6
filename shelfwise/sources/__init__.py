"""Readers for the raw inputs: connector CSV snapshots, database sales shards,
shipment JSON files, the store sheet export and the state-region seed."""
