"""Latency, throughput and lateness metrics for the feed and the jobs."""
