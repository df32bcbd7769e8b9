"""Structured Streaming jobs for incoming downloads and the price update feed.

Rows can arrive days late and must still be processed, so no job drops late data with a watermark.
Each job stores its checkpoint alongside its tables, and batch processing is idempotent.
"""
