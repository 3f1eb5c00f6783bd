"""Structured Streaming jobs that update tables as responses and records arrive.

The service publishes readings weeks late and restates them even later, so no watermark is safe
and late data is never dropped. Bounded state, such as one value per meter, is kept in Spark's
state store. State that grows with history is kept in a date-partitioned table, and each
micro-batch reads and writes only the affected days. Every job resumes from its checkpoint after
a restart, and batch processing is idempotent.
"""
