"""Models that predict answers and failures, and cluster contacts and messages."""
