"""Storage-agnostic DataFrame transformations.

`projection`, `dedup`, `joins`, `ordered`, `quantiles` and `moments` are general-purpose and handle data
skew. The other modules build on them to implement the jobs' business logic.
"""
