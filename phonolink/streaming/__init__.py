"""Structured Streaming jobs. Each stores its checkpoint next to its output and is safe to restart.

Changes are processed no matter how late they arrive, so by default the jobs retain the deduplication
key of every change in the RocksDB state store.

If a feed is roughly ordered by ``received_at``, pass it with a watermark on that column. Keys older
than the watermark are then evicted from state, and their redeliveries are dropped as late data.
"""
