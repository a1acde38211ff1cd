"""Structured Streaming jobs: running totals, windowed counts, message logs and archives.

Every job takes a streaming DataFrame, an output folder and a checkpoint folder, and returns
the started ``StreamingQuery``. ``trigger=None`` processes what is available and stops (for
backfills and tests); a duration such as ``"5 seconds"`` runs micro-batches until stopped.
A restart with the same checkpoint resumes after the last committed batch.
"""
