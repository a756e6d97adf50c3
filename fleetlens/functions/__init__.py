"""Column expressions built from Spark's own functions, so they stay inside codegen.

- ``text``: extraction from capture and log text.
- ``codecs``: JSON encoding and decoding of payloads and documents.
- ``formats``: display formatting of the live status.
"""
