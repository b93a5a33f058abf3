"""Streaming loads: micro-batches of arriving rows published as loads."""
