"""The platform's jobs over arriving data: Structured Streaming with checkpoints.

Every stream reads a table with the file source and handles each micro-batch in ``foreachBatch``.
Writes only append: they are keyed by the micro-batch id (a replayed micro-batch finds its output
already written and adds nothing) or by a business key checked against what was written before,
so a stream stopped at any point and restarted from its checkpoint produces every result once.
"""
