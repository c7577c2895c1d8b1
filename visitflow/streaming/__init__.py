"""Structured Streaming jobs over a stream of actions or landed log files.

Every job writes through ``foreachBatch`` into folders keyed by the
micro-batch id and overwrites exactly that batch's folder, so a batch that
is replayed after a restart replaces its own earlier output instead of
adding to it. Together with the query checkpoint this gives exactly-once
results across stops and restarts.
"""
