"""Readers for the raw extracts and writers for silver tables and reports."""

from tradelens.sources.extracts import Extracts, read_extract
from tradelens.sources.sinks import read_delimited, write_delimited, write_document, write_table

__all__ = ["Extracts", "read_delimited", "read_extract", "write_delimited", "write_document", "write_table"]
