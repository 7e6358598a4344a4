"""Generate test and load data of any size. Output is deterministic per seed, regardless of input order or partitioning."""
