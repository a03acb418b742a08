"""Column builders shared by every warehouse table, and their publication as SQL functions."""

from .dates import date_key, month_key, quarter_key, month_index
from .money import net_sales
from .sql import register_sql_functions

__all__ = ["date_key", "month_key", "quarter_key", "month_index", "net_sales", "register_sql_functions"]
