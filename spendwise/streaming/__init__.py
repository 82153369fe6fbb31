"""Structured Streaming jobs: cleaning order-line exports, keeping monthly
GMV current, scoring requests and monitoring the request stream.

Every job reads files with a declared schema, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point.  Sinks
are Parquet file sinks (exactly-once through their commit log) or
append-only versioned tables written from ``foreachBatch``, so a replayed
micro-batch never loses or doubles a row.
"""
