"""Structured Streaming jobs.

Each job reads one or two input tables as Parquet file streams and incrementally updates a table
under ``output_dir``. By default it processes all available input, stops, and returns that table.
When restarted with the same ``output_dir``, it resumes without losing or duplicating input.

Sales can arrive arbitrarily late, so a watermark could never safely evict state. Any state that
grows with the data is therefore persisted in tables rather than in the executors' state store.
"""
