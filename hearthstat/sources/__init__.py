"""Readers and writers for input tables, CSV, JSON, spreadsheets, web pages, databases and stored results."""
