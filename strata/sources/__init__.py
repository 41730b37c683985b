"""Readers and writers: sheet tables, workbooks, layers and the catalog."""
