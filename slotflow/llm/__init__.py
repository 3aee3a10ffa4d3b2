"""Operators that prepare text for language-model training: deduplication, decontamination,
secret and personal-data scans, quality rules, archive conversion, chat threads and packing.
"""
