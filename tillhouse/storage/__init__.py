"""Paths and intermediate results on the cluster's shared file system."""
