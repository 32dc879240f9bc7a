"""Ready-to-run jobs: each reads the tables under a folder and returns or
writes its result.  Every function here takes ``(spark, base)`` where
``base`` is the folder holding the tables as ``<name>.parquet``."""
