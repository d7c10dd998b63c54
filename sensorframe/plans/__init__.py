"""Ready-made jobs over the standard tables.

Each job is a function ``(spark, base_dir) -> DataFrame``: ``base_dir`` is the
folder holding ``<table>.parquet``. Jobs that write (sinks, stored tables,
models, stream checkpoints) put their output in a fresh folder below
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
