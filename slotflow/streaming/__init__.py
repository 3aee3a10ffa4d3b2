"""Structured Streaming jobs: log documents, rolled logs, symbol counts, RTP, likes and syslog rows."""
