"""Cluster utilities: file system access, scratch storage, size estimates and concurrency."""
