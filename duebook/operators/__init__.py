"""Generic table operators used to build the receivables jobs."""
