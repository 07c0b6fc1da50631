"""Reading inputs and writing replaceable outputs."""

from cohortlab.sources.tables import (
    inline_table,
    overwrite_table,
    read_table,
    scan_date_range,
    scan_snapshot,
)

__all__ = ["inline_table", "overwrite_table", "read_table", "scan_date_range", "scan_snapshot"]
