"""Batch jobs, grouped by domain.

Every job is a function `job(spark, source, ...)` that returns a DataFrame. `source` is a directory or an
`Inventory`. Jobs that write output take a `target` next, followed by their keyword parameters. Strings are
always compared exactly: case, whitespace padding and Unicode normalization form are all significant.
"""
