"""Node capacity planning: workload placement, failure impact and draining."""
