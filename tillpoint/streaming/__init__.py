"""Structured Streaming versions of the funnel, cleaning, ledger and telemetry jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off. Sinks are either Spark's file sink (exactly once
through its commit log) or ``foreachBatch`` writers that overwrite one
folder per batch id, so a re-run batch replaces its own output.
"""
