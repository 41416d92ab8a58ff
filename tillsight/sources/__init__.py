"""Table scans, command-log decoding, workbook reading and snapshot export."""

from tillsight.sources.tables import SCHEMAS, ShopTables, load_table, table_path

__all__ = ["SCHEMAS", "ShopTables", "load_table", "table_path"]
