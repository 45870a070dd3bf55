"""Structured Streaming jobs.

Each job reads a topic (Kafka or a Parquet folder that receives new files),
applies the same operators as the batch jobs and writes through
``foreachBatch`` into folders keyed by micro-batch id, so a batch replayed
after a failure overwrites its own output instead of duplicating it. The
checkpoint folder holds offsets, the watermark and operator state; a job
stopped after any completed micro-batch resumes from it.

Watermarks are Spark's: a micro-batch drops rows against the watermark of
the previous batch, with millisecond resolution. ``start_behind_split`` chains
a bar job behind an exact late-tick split. ``barsmith.plans.replay``
computes the final tables of the same jobs for a replay with one
micro-batch per broker second."""
