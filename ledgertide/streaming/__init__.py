"""Restartable Structured Streaming jobs on the transaction topic."""
