"""Structured Streaming jobs that update tables incrementally as data arrives.

Samples and counts can arrive months late and must still be included, so no job sets a watermark.
"""
