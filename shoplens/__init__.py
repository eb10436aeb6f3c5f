"""shoplens: retail order analytics on PySpark.

Every report, check and derivation is a function from DataFrames to a
DataFrame.  Nothing is collected to the driver except small, bounded
control data (range boundaries for global ranking, per-bucket counts).
"""

from shoplens.sources.tables import ShopTables, read_shop, read_table

__all__ = ["ShopTables", "read_shop", "read_table"]
