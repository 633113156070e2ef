"""The queries: indicators, audits, variants and combined diagnostics.

Each query takes the table bundle and parameters and returns a lazy
DataFrame.
"""
