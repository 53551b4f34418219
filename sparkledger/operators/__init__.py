"""Ledger operators: posting rules, validation, closing, VAT, assets, FIFO, grading."""
