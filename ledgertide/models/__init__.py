"""Models fitted on indicator snapshots. Each can be saved and applied to later snapshots."""
