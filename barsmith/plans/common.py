"""Shared steps of the batch jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.ticks import parse_ticks
from barsmith.schemas import TICK_FIELDS
from barsmith.sources import read_table, work_folder

BAR_FIELDS = ("symbol", "price", "size", "volume", "isContinuous", "time")


def load_ticks(spark: SparkSession, data_dir: str, fields=TICK_FIELDS, **kw) -> DataFrame:
    """Decoded ticks of the raw trade topic."""
    return parse_ticks(read_table(spark, data_dir, "tick_records"), fields, **kw)


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_folder(spark, job)


def materialize(df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back. Downstream
    steps then start from durable files, not from the lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def sub(path: str, name: str) -> str:
    return os.path.join(path, name)


def _duck_text(field: str) -> str:
    return (f"CASE json_type(j, '$.{field}') WHEN 'VARCHAR' THEN j->>'$.{field}' WHEN 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(j, '$.{field}') AS VARCHAR) END")


def _duck_double(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(j->>'$.{field}' AS DOUBLE) END")


def _duck_bigint(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.{field}' AS BIGINT) END"


def _duck_bool(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'BOOLEAN' THEN CAST(j->>'$.{field}' AS BOOLEAN) END"


# DuckDB SQL that decodes the raw trade topic (view `tick_records`) into
# typed ticks, written independently of the Spark decoder to test it.
DECODED_TICKS_SQL = f"""
SELECT {_duck_text('symbol')} AS symbol, {_duck_text('type')} AS type,
       {_duck_text('exchange')} AS exchange, {_duck_text('market')} AS market,
       {_duck_double('price')} AS price, {_duck_bigint('size')} AS size,
       {_duck_double('bid')} AS bid, {_duck_double('ask')} AS ask,
       {_duck_bigint('volume')} AS volume, {_duck_bool('isContinuous')} AS "isContinuous",
       CASE WHEN tm_us >= 0 AND tm_us < 253402300800000000 THEN make_timestamp(tm_us) END AS time,
       {_duck_text('serial')} AS serial, {_duck_text('id')} AS id, {_duck_text('channel')} AS channel,
       "partition", "offset", timezone('UTC', "timestamp") AS broker_time, is_object, v AS value_text
FROM (
  SELECT *, CASE WHEN regexp_full_match(tm_text, '-?[0-9]{{1,19}}') THEN TRY_CAST(tm_text AS BIGINT) END AS tm_us
  FROM (
    SELECT *, {_duck_text('time')} AS tm_text
    FROM (
      SELECT *, CASE WHEN is_object THEN CAST(v AS JSON) END AS j
      FROM (SELECT r.*, v, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_object
            FROM (SELECT *, decode(value) AS v FROM tick_records) r))))
"""


def with_views(sql: str, **views: str) -> str:
    """Prefix ``sql`` with the given views as common table expressions,
    merging with a leading ``WITH`` of its own."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in views.items())
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def with_decoded_ticks(sql: str, **views: str) -> str:
    """``sql`` over the decoded ticks view ``ticks`` plus further views."""
    return with_views(sql, ticks=DECODED_TICKS_SQL, **views)


def _duck_time(field: str) -> str:
    return (f"timezone('UTC', TRY_CAST(CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN j->>'$.{field}' END "
            f"AS TIMESTAMPTZ))")


# DuckDB SQL that decodes the published bar topic (view `bar_records`).
DECODED_BARS_SQL = f"""
SELECT "partition", "offset", timezone('UTC', "timestamp") AS broker_time, decode(key) AS key,
       {_duck_text('symbol')} AS symbol, {_duck_double('vwap_price_per_sec')} AS vwap_price_per_sec,
       {_duck_bigint('volume_till_now')} AS volume_till_now, {_duck_bigint('size_per_sec')} AS size_per_sec,
       {_duck_time('last_data_time')} AS last_data_time, {_duck_bool('isContinuous')} AS "isContinuous",
       {_duck_time('start')} AS start, {_duck_time('end')} AS "end", {_duck_time('current_time')} AS "current_time"
FROM (SELECT *, CASE WHEN is_object THEN CAST(v AS JSON) END AS j
      FROM (SELECT r.*, v, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_object
            FROM (SELECT *, decode(value) AS v FROM bar_records) r))
"""

# DuckDB SQL that decodes landed frames (view `feed_frames`) and applies the
# subscription rule with a correlated lookup of the latest request.
DECODED_FRAMES_SQL = f"""
SELECT f.*, coalesce((
         SELECT action FROM subscriptions s
         WHERE s.gateway = f.gateway AND s.channel = 'trades' AND upper(trim(s.symbol)) = f.payload_symbol
           AND s.requested_at <= f.received_at_tz
         ORDER BY s.requested_at DESC, s.sub_id DESC LIMIT 1) = 'subscribe', false) AS subscribed,
       coalesce((
         SELECT action FROM subscriptions s
         WHERE s.gateway = f.gateway AND s.channel = 'books' AND upper(trim(s.symbol)) = f.payload_symbol
           AND s.requested_at <= f.received_at_tz
         ORDER BY s.requested_at DESC, s.sub_id DESC LIMIT 1) = 'subscribe', false) AS books_subscribed
FROM (
  SELECT frame_id, gateway, timezone('UTC', received_at) AS received_at, received_at AS received_at_tz, frame,
         parsed, CASE WHEN parsed THEN {_duck_text('event')} END AS event,
         CASE WHEN parsed THEN {_duck_text('channel')} END AS channel,
         CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN CAST(json_extract(j, '$.data') AS VARCHAR) END AS payload,
         CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN
              CASE json_type(j, '$.data.symbol') WHEN 'VARCHAR' THEN j->>'$.data.symbol' WHEN 'NULL' THEN NULL
                   ELSE CAST(json_extract(j, '$.data.symbol') AS VARCHAR) END END AS payload_symbol
  FROM (SELECT *, CASE WHEN parsed THEN CAST(frame AS JSON) END AS j
        FROM (SELECT *, coalesce(CASE WHEN json_valid(frame) THEN json_type(frame) = 'OBJECT' END, false) AS parsed
              FROM feed_frames))) f
"""
