"""Readers of the log tables and files, and the job's two sinks."""
