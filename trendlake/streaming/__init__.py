"""Structured Streaming versions of the incremental jobs.

Each stream keeps its progress in a checkpoint folder (offsets and operator
state) and writes every micro-batch's output to a :class:`BatchLog`, keyed by
batch id, so a replayed batch never counts twice and a stopped stream resumes
where it left off. The current result is a view over the log.
"""
