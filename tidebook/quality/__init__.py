"""Declarative data quality tests for the marts, and reports on dropped, duplicate and missing data in each layer."""
