"""Readers and writers for ledger tables, the chart, FX bulletins and master data."""
