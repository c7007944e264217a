"""approxframe: approximate analytics as plain Spark DataFrame transformations.

Samplers attach a ``_weight`` column (the number of input rows each kept row
stands for); estimators scale by it; sketches are small, mergeable tables that
can be saved, unioned and re-aggregated. Everything composes with
``DataFrame.transform`` and is planned by Catalyst.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
