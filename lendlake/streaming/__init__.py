"""Jobs that consume a feed with Structured Streaming.

Each job processes the files that have arrived since its last run, publishes to `target` after every
micro-batch, and returns its current result. Use `TriggerSettings` to keep it running instead.
"""
