"""barsmith: market trade ticks to VWAP bars on Apache Spark.

The library turns raw trade records (as a Kafka topic or its Parquet twin
delivers them) into typed ticks, one-second (or any width) volume-weighted
price bars, moving averages, keyed JSON publications and data-quality
reports. Every job is a chain of DataFrame operators, so the same code
serves batch tables and Structured Streaming.

Layout:

- ``functions``: column expressions (JSON decoding, event time, ordering keys).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``sources``: readers and writers for topics, tables and keyed records.
- ``plans``: batch jobs, one per report or table, taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs with checkpoints and watermarks.
"""

__version__ = "0.1.0"
