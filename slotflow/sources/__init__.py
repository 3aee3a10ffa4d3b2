"""Readers: Parquet tables, wager logs with their manifest, delimited and ragged text, syslog archives."""
