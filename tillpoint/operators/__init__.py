"""Lazy DataFrame operators grouped by domain."""
