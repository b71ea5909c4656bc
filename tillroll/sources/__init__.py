"""Readers for export tables and CSV exports."""
