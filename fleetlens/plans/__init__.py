"""Named jobs: each reads a folder of tables and returns its result as a DataFrame.

Every job has the signature ``job(spark, root, ...)`` where ``root`` is the folder that
holds ``device_lines.parquet``, ``topic_messages.parquet``, ``process_samples.parquet``
and ``mart_changes.parquet``. Jobs that keep tables or checkpoints write them under the
session's ``spark.checkpoint.dir``.

- ``captures``: jobs over raw capture lines.
- ``topics``: jobs over broker topic records.
- ``marts``: jobs over the marts' change feed.
- ``processes``: jobs over process snapshots.
- ``analytics``: fleet rollups, episodes, approximations and models.
"""
