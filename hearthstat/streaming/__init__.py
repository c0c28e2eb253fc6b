"""Structured Streaming jobs that update tables incrementally as input files arrive.

Each job processes all available files in its input table's directory, stops, and returns the stored table.
Checkpoints are kept under ``streams/`` in the output directory, so the next run resumes without losing or
duplicating rows, even after a crash. Late data is always accepted, so no watermarks are used.
"""
