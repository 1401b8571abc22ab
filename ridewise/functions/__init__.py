"""Scalar Column functions and seeded, partition-independent randomness."""
