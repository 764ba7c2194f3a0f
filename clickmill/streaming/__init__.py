"""Structured Streaming jobs.

Each job returns a configured ``DataStreamWriter``. Pass it to :func:`sinks.run_available_now` to
process the available data and stop, or set a trigger and start it as a long-running query. No job
sets a watermark: redelivered events arrive weeks late, and one bad timestamp could advance the
watermark by years, causing all other events to be dropped as late.

Without a watermark Spark never evicts state, so the state store is used only for hourly totals.
State that grows with users or products is kept in partitioned tables, from which each batch reads
only what it needs.
"""
