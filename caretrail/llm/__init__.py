"""Operators for preparing text corpora: tokens, near-copies, quality, licences, shards and mixes."""
