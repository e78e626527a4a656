"""Reconciliation between the data stores and validation against the declared schema."""
