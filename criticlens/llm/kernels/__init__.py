"""NumPy and Arrow helpers that the corpus operators run inside tasks, on bounded batches."""
