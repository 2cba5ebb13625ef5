"""Structured Streaming jobs: raw-hit ingest and live funnel counters.

Each job reads its source with ``readStream``, keeps progress and state in
a checkpoint folder (so a restarted job resumes without losing or repeating
rows), and writes every micro-batch into its own ``batch_id=N`` folder with
overwrite, so replaying a batch after a failure replaces rather than
duplicates it. ``final_*`` readers turn those folders into the job's table.
"""
