"""Readers of stored tables and landed feed pages."""
