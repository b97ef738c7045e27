"""Streaming jobs: each consumes a streaming DataFrame and updates an output directory."""
