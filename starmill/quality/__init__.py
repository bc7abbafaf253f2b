"""Data quality: post-load checks, star schema integrity, reconciliation and profiling."""
