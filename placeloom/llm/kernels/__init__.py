"""Kernels that run within a single task, each on a batch or block of bounded size."""
