"""Jobs: models composed over the raw tables of one landing root, plus the
ingest, load, upsert and full-build jobs that write tables."""
