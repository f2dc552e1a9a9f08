"""Structured Streaming jobs that update reconciliations incrementally as records arrive.

Ledger records can arrive months late and must still be processed, so no job uses a watermark or
drops late rows. State never expires and is stored in Parquet tables, where it uses no executor
memory and hot keys can be salted. Every job resumes from its checkpoint without loss or duplication.
"""
