"""Streaming and realtime inventory analytics on Spark."""
