"""Batch jobs that write the warehouse: the three layer loads, the full refresh, validation, exports and samples."""
