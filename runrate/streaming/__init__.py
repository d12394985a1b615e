"""Structured Streaming jobs over the change log and incoming CSV files.

Changes and their duplicates can arrive arbitrarily late. A watermark would drop late rows, and
without one Spark's state store would grow unbounded on the executors. The jobs therefore keep their
state in stored tables and use ``foreachBatch``. Each micro-batch reads only the state it can affect
and recomputes the results it invalidates.
Results never depend on how the input is split into micro-batches.
"""
