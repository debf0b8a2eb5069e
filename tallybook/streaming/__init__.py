"""Structured Streaming forms of the feed jobs.

Each job reads the status feed as a file stream, keeps its progress in a
checkpoint, and writes every micro-batch's output under a folder named by the
batch id, replacing that folder on a retry, so a restarted job neither loses
nor repeats messages.  ``available_now=True`` replays what is there and stops,
which is how the batch queries and tests run them.
"""
