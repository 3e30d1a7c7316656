"""Structured Streaming jobs that incrementally update tables as new raw files arrive.

No job uses a watermark: late rows and late duplicates must be handled as if they arrived on time.
"""
