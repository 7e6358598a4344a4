"""Reusable DataFrame operators that Spark lacks, each designed to handle heavily skewed keys."""
