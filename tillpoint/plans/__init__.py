"""Whole jobs: read tables, compose operators, write results."""
