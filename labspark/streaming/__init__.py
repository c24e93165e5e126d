"""Structured Streaming jobs that keep back-office views current as rows arrive."""
