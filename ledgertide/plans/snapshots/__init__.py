"""Point-in-time indicator snapshots for all active users."""
