"""Readers for the raw tables and the report files."""

from episodic.sources.tables import (CXR_FINDINGS, ECG_MEASUREMENTS, ECG_REPORTS, SCHEMAS,
                                     TABLE_NAMES, Tables, ddl, read_table, read_text_tables)

__all__ = ["CXR_FINDINGS", "ECG_MEASUREMENTS", "ECG_REPORTS", "SCHEMAS", "TABLE_NAMES",
           "Tables", "ddl", "read_table", "read_text_tables"]
