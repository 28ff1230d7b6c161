"""Preparing text and vectors for training large models: filters, near-duplicates, scans, mixing and packing."""
