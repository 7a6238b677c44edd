"""Models trained on the samples. Results are deterministic regardless of input partitioning."""
