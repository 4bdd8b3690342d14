"""Utilities for reading tables and feeds and writing results."""
