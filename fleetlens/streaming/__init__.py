"""Checkpointed Structured Streaming jobs built from the batch operators.

Each job takes a streaming DataFrame (a file stream or Kafka), an output location and a
checkpoint folder, and returns the running ``StreamingQuery``. Stateless jobs append
through the file sink (exactly-once with the checkpoint); others keep the results of each
micro-batch in a log.

- ``ingest``: topic-to-mart jobs, capture ingest, change-feed tail, live feed, live status.
- ``results``: results that change as rows arrive, or that span micro-batches (polls, alerts).
- ``windows``: event-time windows, sessions and de-duplication.
"""
