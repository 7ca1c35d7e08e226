"""Incremental ingest of log exports that keep arriving as files.

The feature jobs read finite logs.  When exports land in a folder over
time, ``ingest_stream`` applies the same row validation to each new
file with Structured Streaming and appends valid and quarantined rows
to tables, so the batch jobs can read a validated log.
"""
