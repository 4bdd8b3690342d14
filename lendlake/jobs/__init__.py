"""Batch jobs that write output tables.

Each job reads from `source`, publishes to `target`, and returns a result read back from the output.
Rerunning a job on the same target resumes it. Without a target, it writes to a new directory under
the session's checkpoint directory.
"""
