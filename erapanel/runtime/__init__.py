"""Cluster runtime support: shared scratch space, size limits and code distribution to executors."""
