"""Readers and writers: topics (Kafka or their Parquet twins), landed tables
and keyed-record sinks."""

from barsmith.sources.tables import read_table, shared_folder, work_folder
from barsmith.sources.records import (
    kafka_options,
    read_frames,
    read_frames_stream,
    read_records,
    read_records_stream,
    write_by_key,
    write_keyed_records,
)

__all__ = [
    "kafka_options", "read_frames", "read_frames_stream", "read_records", "read_records_stream", "read_table",
    "shared_folder", "work_folder", "write_by_key", "write_keyed_records",
]
