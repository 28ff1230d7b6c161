"""Readers, writers and codecs: tables, channels, payloads, vector files."""
