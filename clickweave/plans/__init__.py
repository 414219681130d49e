"""Plan-shaping helpers: split order scans, size-checked broadcasts, lineage cuts."""

from clickweave.plans.broadcast import broadcast_if_small, small_enough
from clickweave.plans.scans import (
    carry_forward_last,
    keyed_previous,
    keyed_row_number,
    order_buckets,
    prefix_max,
)

__all__ = [
    "broadcast_if_small",
    "carry_forward_last",
    "keyed_previous",
    "keyed_row_number",
    "order_buckets",
    "prefix_max",
    "small_enough",
]
