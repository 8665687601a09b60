"""Operators that prepare text for training language models: de-duplication,
filtering, tokenizing, formatting, sharding and storing."""
