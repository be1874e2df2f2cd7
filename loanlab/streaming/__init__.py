"""Structured Streaming jobs.

Each job processes the available input, updates its tables in ``output_dir`` and returns its main table. When rerun
with the same ``output_dir``, even after a crash, it resumes from its checkpoint with exactly-once semantics.
Set ``Settings.trigger_interval`` to keep a job running instead.

No job sets a watermark, because duplicates and late messages can arrive after any delay and must still be handled.
"""
