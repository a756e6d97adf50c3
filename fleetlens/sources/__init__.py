"""Readers and writers: capture tables, broker topics and mart tables.

- ``tables``: read a named table of a folder, in batch or as a file stream.
- ``topics``: topic records from Kafka or from a file-backed topic with the Kafka schema.
- ``marts``: append-only mart tables, merge-by-key tables and their change feeds.
- ``document_store``: writers that deliver documents to a store, each once.
- ``batch_log``, ``seen``: results of micro-batches, and which lines were handled before.
"""
