"""Column expressions shared by the operators."""

from meterbook.functions.csvtext import csv_fields, csv_records, header_names
from meterbook.functions.dates import has_date_shape, is_date_shaped, month_of
from meterbook.functions.numeric import lenient_number, total, with_number
from meterbook.functions.paging import page_bounds

__all__ = [
    "csv_fields",
    "csv_records",
    "has_date_shape",
    "header_names",
    "is_date_shaped",
    "lenient_number",
    "month_of",
    "page_bounds",
    "total",
    "with_number",
]
