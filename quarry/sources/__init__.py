"""Sources and sinks: typed readers for Parquet, CSV/TSV, JSON and raw text, and writers
for CSV/TSV, JSON Lines, text reports and Parquet tables."""

from quarry.sources.readers import (
    date_range,
    random_table,
    read_table,
    scan_csv,
    scan_json_columns,
    scan_json_document,
    scan_jsonl,
    scan_text_fields,
    scan_text_lines,
    scan_tsv,
)

__all__ = [
    "date_range",
    "random_table",
    "read_table",
    "scan_csv",
    "scan_json_columns",
    "scan_json_document",
    "scan_jsonl",
    "scan_text_fields",
    "scan_text_lines",
    "scan_tsv",
]
