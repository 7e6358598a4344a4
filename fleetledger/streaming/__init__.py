"""Structured Streaming jobs over the two feeds.

Each job processes the files of its feed, stores its tables and checkpoint under `target`, and returns its
result table. Rerunning with the same target resumes from the checkpoint. `files_per_batch` limits the
micro-batch size. With `poll_seconds`, the job polls for new files instead of stopping at the end of the feed.

The feeds have unbounded lateness and no late row may be dropped, so no job uses a watermark. Results are
upserted so that late rows can still correct them, and state is stored in RocksDB or in tables, not on the heap.
"""
