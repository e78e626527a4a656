"""Rolling indicators over the window ending at each transaction."""
