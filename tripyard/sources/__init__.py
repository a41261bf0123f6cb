"""Data sources: exports, landing zone files, request directories and REST services."""
