"""Continuous versions of the write workflows, on Structured Streaming.

Each stream hands every micro-batch to a ``foreachBatch`` writer.  A batch
appends its rows stamped with its epoch and attempt, and reads only the
latest attempts of earlier epochs.  With the query's checkpoint this gives
each input row exactly one effect, however often the job stops and starts.
"""
