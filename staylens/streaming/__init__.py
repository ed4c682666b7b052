"""Structured Streaming jobs over the message feeds (``jobs``) and their
exactly-once sinks (``sinks``)."""
