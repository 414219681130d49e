"""Typed readers: tables of a data folder, text files and CSV landings, batch or stream."""

from clickweave.sources.tables import read_folder_stream, read_table, read_table_stream, table_path
from clickweave.sources.text import read_text_lines, read_text_lines_stream

__all__ = [
    "read_table",
    "read_table_stream",
    "read_folder_stream",
    "table_path",
    "read_text_lines",
    "read_text_lines_stream",
]
