"""Structured Streaming jobs over delivered workbook sheets."""
