"""Statistical models that provide context for alerts and digests."""
