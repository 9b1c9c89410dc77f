"""Batch jobs that read, compute and commit tables.

Most accept `inputs`, a fingerprint of their input data. A job is skipped if its latest output
records the same fingerprint. Without a fingerprint, it always runs.
"""
