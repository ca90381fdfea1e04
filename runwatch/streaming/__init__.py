"""Structured Streaming jobs. Each ``start_...`` function returns the running queries.

Every job resumes from its checkpoint and labels its writes so that replaying a micro-batch is
idempotent. Run log rows can arrive days late, so jobs drop late data only when a lateness threshold
is configured.
"""
