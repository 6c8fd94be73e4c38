"""Readers and writers: declared-schema table scans, CSV and workbook files, result sinks."""
