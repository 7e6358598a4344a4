"""Shared test helpers: input builders, row-by-row reference implementations and result comparisons."""
