"""Readers and writers: study tables, workbooks, CSV exports and the table store."""
