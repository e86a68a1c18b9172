"""Where data comes from and goes to: the raw feed, the model warehouse and generated feeds."""

from starmart.sources.feed import Feed, read_feed, read_table
from starmart.sources.warehouse import Warehouse, warehouse_for

__all__ = ["Feed", "Warehouse", "read_feed", "read_table", "warehouse_for"]
