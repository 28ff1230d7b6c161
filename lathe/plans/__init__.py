"""End-to-end jobs: each reads named tables from a folder and returns a DataFrame."""
