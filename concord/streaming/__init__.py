"""Structured Streaming jobs: extract lines parsed as they arrive, warehouse loads checked as
they land, and run-log events folded into a latest-state table.  Each job keeps its progress
in a checkpoint folder on shared storage and its outputs in tables written per micro-batch
(overwriting that batch's partition), so a restart neither repeats nor loses a row."""
