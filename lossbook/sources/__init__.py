"""Readers for raw feeds and inbound files, and writers for tables and extracts."""
