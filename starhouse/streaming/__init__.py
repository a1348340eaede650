"""Streaming jobs that update stored tables incrementally as log files arrive.

Rows may be months late, duplicated or dated years in the future, and each must be counted exactly once.
A watermark would drop some of them, and a state store without one would retain every id indefinitely.
The stored tables therefore serve as the state: each micro-batch is deduplicated against them and commits
all of its writes in one release. This makes replaying a batch after a failure idempotent.
"""
