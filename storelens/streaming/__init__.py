"""Structured Streaming jobs over invoices arriving as files."""
