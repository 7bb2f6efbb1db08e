"""Models trained on the feed: delays, modes, daily profiles, volumes and poll anomalies."""
