"""Reading, writing and publishing the shop tables: Parquet, CSV, snapshots."""
