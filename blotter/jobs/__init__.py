"""Batch jobs. Each takes an input DataFrame and writes its results to an output directory."""
