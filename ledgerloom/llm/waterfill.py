"""Sharing an amount by weight among parts that can't take more than their room."""

from __future__ import annotations

import numpy as np


def water_fill(total: float, weights: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Share ``total`` in proportion to ``weights``, none above its ``room``.

    Parts whose share exceeds their room are held there and what they leave is
    shared among the others by weight, until all fit. If the rooms don't add up
    to the total, all are full.
    """
    weights, room = np.asarray(weights, float), np.asarray(room, float)
    out, free, left = np.zeros(len(room)), (room > 0) & (weights > 0), min(float(total), float(room.sum()))
    while free.any():
        share = np.where(free, left * weights / weights[free].sum(), 0)
        over = free & (share > room)
        if not over.any():
            return out + share
        out[over] = room[over]
        left, free = left - room[over].sum(), free & ~over
    return out
