"""Reading warehouse tables and files, and writing marts."""

from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.sources.files import read_csv, write_csv

__all__ = [
    "SCHEMAS", "read_table", "table_path", "read_csv", "write_csv",
    
]
