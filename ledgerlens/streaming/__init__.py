"""Structured Streaming jobs that keep stored tables current as feeds arrive.

Each job reads its feed with a declared schema, saves progress in a checkpoint folder below the
storage root, and writes in a way that a replayed micro-batch after a restart cannot change the
result: file sinks are exactly-once, and ``foreachBatch`` sinks append rows that are merged by
key on read, so writing a batch twice is the same as writing it once.
"""
