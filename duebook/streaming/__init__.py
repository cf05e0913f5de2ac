"""Streaming jobs that update tables as ledger lines, pay lines and statement files arrive.

Each stream is a single Structured Streaming aggregation or join, with state stored in RocksDB and in the
stream's checkpoint. Receivables accept arbitrarily late data, so there is no watermark and state never expires.
Each micro-batch appends its changed rows to a Parquet table, which the stream itself never reads.
"""
