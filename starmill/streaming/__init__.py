"""Structured Streaming jobs for landed files and incremental deliveries.

Each job stores its checkpoint next to its tables, so restarting it on the same target resumes it. With a trigger
``interval`` such as '1 minute' it runs indefinitely; without one it processes the available data and stops.
"""
