"""Incremental loads: merge delivered changes into stored tables without a full reload.

Each merge writes only the affected data and commits atomically. Merges are idempotent, and deliveries may be
merged in any order or in parts. The ``action`` column ('kept', 'updated' or 'inserted') is relative to the initial
load, so it is also unchanged by a repeated merge.
"""
