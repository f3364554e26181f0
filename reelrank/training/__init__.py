"""Synchronous data-parallel training: Spark sums gradients over a batch of users before each parameter update."""
