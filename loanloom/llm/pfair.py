"""Proportionate-fair (Pfair) scheduling of source blocks into slots (Baruah et al., 1996)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

RESOLUTION = 1 << 16


def to_integer_shares(weights: Sequence[Fraction]) -> list[int]:
    """Convert weights that sum to 1 into block counts per period.

    The counts are exact if the weights have a common denominator of at most `RESOLUTION`.
    Otherwise they are rounded to that resolution, with a minimum of one block per source.
    """
    period = min(math.lcm(*(weight.denominator for weight in weights)), RESOLUTION)
    return [max(1, round(weight * period)) for weight in weights]


def build_period_schedule(shares: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Return (source, block number, release time, deadline) for each slot in one period.

    For weight w, block j is released at floor(j / w) and due by ceil((j + 1) / w). Released blocks
    are scheduled earliest deadline first, with ties broken by source index. No deadline is missed,
    so after t slots a source's block count differs from w * t by less than one. Every source has
    zero lag at the end of a period, so the schedule repeats indefinitely.
    """
    period = sum(shares)

    def compute_window(source: int, block: int) -> tuple[int, int, int, int]:
        share = shares[source]
        return block * period // share, -(-(block + 1) * period // share), source, block

    pending = sorted(compute_window(source, 0) for source in range(len(shares)))
    released, slots = [], []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            release, deadline, source, block = heapq.heappop(pending)
            heapq.heappush(released, (deadline, source, block, release))
        deadline, source, block, release = heapq.heappop(released)
        slots.append((source, block, release, deadline))
        heapq.heappush(pending, compute_window(source, block + 1))
    return slots
