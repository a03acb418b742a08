"""Reading the source extracts and storing the warehouse tables."""

from .tables import (
    SOURCE_SCHEMAS,
    WAREHOUSE_COLUMNS,
    read_source,
    read_typed,
    strict_cast,
)
from .store import Warehouse

__all__ = ["SOURCE_SCHEMAS", "WAREHOUSE_COLUMNS", "read_source", "read_typed", "strict_cast", "Warehouse"]
