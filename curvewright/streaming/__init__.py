"""Structured Streaming jobs that incrementally update tables and alerts.

Every job resumes from its checkpoint with exactly-once semantics and produces the same result
regardless of micro-batch boundaries. No job sets a watermark, because rows must be processed no
matter how late they arrive.
"""
