"""Structured Streaming form of the monitoring: closed buckets as they close, and their alerts."""
