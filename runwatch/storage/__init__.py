"""Storage for job outputs: ledgers, outboxes, result tables and snapshots.

Every write goes to a new folder. Nothing is overwritten, and only a job's own scratch tables are deleted.
"""
