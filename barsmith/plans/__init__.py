"""Batch jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` is a
folder of ``<table>.parquet`` tables (``tick_records``, ``bar_records``,
``feed_frames``, ``subscriptions``), and returns a DataFrame. Jobs that
publish or land data write under the session's shared checkpoint folder
unless an output folder is given."""
