"""Reading and writing the ledger, seller and feed tables, and SQL views over them."""

from payrecon.sources.tables import (
    export_csv,
    export_report,
    load_csv,
    load_table,
    load_tables,
    new_run_folder,
    save_table,
    work_folder,
)
from payrecon.sources.views import QUERY_BANK, register_views, run_bank_query

__all__ = [
    "QUERY_BANK",
    "export_csv",
    "export_report",
    "load_csv",
    "load_table",
    "load_tables",
    "new_run_folder",
    "register_views",
    "run_bank_query",
    "save_table",
    "work_folder",
]
