"""Spark-native general-ledger analytics.

Turns tables or streams of business documents into balanced double-entry
journal lines for many entities at once, and derives trial balances,
statements, VAT settlement, the period close, depreciation, FIFO inventory
cost, ratios, forecasts and grading reconciliations from the journal.

Every operator is a plain function from DataFrames to DataFrames built from
built-in Spark SQL expressions, so Catalyst can push filters down, prune
columns and plan partial aggregation.
"""

__all__ = ["constants"]
