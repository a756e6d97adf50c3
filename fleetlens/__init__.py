"""fleetlens: Spark jobs for the telemetry and error logs of a fleet of Android devices.

The package turns raw device capture text into resource samples and error records,
moves broker records into append-only marts, and reduces the marts' change feed to
the live status of every device, in batch and as Structured Streaming queries.

Layout:

- ``functions``: column expressions (text extraction, JSON codecs, formatting).
- ``operators``: DataFrame -> DataFrame transformations, composable with ``df.transform``.
- ``sources``: readers and writers for the capture, topic and mart tables.
- ``streaming``: checkpointed streaming jobs built from the same operators.
- ``plans``: named jobs that read a folder of tables and return a result DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
