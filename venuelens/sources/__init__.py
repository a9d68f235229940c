"""Table readers, writers and the declared input schemas."""

from venuelens.sources.schemas import TABLES
from venuelens.sources.tables import (
    load,
    read_json,
    read_json_inferred,
    read_table,
    read_text,
    parse_json_lines,
)
from venuelens.sources.sinks import write_table, write_text, work_dir

__all__ = [
    "TABLES",
    "load",
    "parse_json_lines",
    "read_json",
    "read_json_inferred",
    "read_table",
    "read_text",
    "work_dir",
    "write_table",
    "write_text",
]
