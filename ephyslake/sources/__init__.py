"""Readers and writers: raw sheet tables, workbooks, SQL databases."""
