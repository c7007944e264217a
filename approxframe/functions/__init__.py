"""Column-level building blocks: number parsing, seeded hashes, estimators."""

from approxframe.functions.numbers import leading_number, measure, number_class
from approxframe.functions.hashing import fast_uniform, seeded_hash, uniform, uniform_bits
from approxframe.functions.estimators import (
    exact_count, est_count, est_sum, est_avg, est_min, est_max, count_numbers,
)

__all__ = [
    "leading_number", "measure", "number_class",
    "seeded_hash", "uniform", "uniform_bits", "fast_uniform",
    "exact_count", "est_count", "est_sum", "est_avg", "est_min", "est_max", "count_numbers",
]
