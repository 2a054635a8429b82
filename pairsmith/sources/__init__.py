"""Readers: named tables, snapshot splits, local files and uploaded bundles."""
