"""DataFrame-to-DataFrame transformations.

These assume skewed data: one listener, track or artist may account for a third of the rows. Rows
are aggregated before any window function, and window partitions are bounded by the calendar or a
low-cardinality column. No broadcast hints are used; Spark chooses the join strategy by size.
"""
