"""Writers: landed partitions, whole-table refreshes, keyed upserts and loads."""
