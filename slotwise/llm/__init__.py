"""Operators that clean, score, mix and shard text for training language models."""
