"""Accounts-receivable master tables, feeds and analytics on Apache Spark."""
