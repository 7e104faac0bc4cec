"""Prepare text corpora as training data: extract, filter, deduplicate, mix, tokenise, shard."""
