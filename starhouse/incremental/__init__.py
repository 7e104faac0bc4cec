"""Incremental merges that apply a batch of changes to stored tables."""
