"""Ready-made jobs over a folder of tables, each a function of ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``: ``wiki_lines`` (one row
per dump line), ``rank_runs`` (submitted ranking runs) and
``checkpoint_lines`` (lines of the state files runs left behind).  Jobs that
write files put them in a new folder under the session's checkpoint folder.
"""
