"""Signatures of weighted bags whose collisions estimate their weighted Jaccard similarity.

An element's weight axis is cut into octaves 0-1, 1-2, 2-4, 4-8 and so on. Each octave of each
element has its own Poisson process of points (time, level on the weight axis, register), at a
rate in proportion to the octave's width. A point counts where its level lies under the
element's weight. Each register keeps the earliest point that counts; two bags share it with
the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers over 0, up to 1, from random 64-bit integers."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def signatures(bag: np.ndarray, element: np.ndarray, weight: np.ndarray, bags: int, registers: int) -> np.ndarray:
    """(bags, registers) array of 64-bit values; `element` weighs `weight` (1 or more) in bag number `bag`.

    Each element appears once in a bag. A bag without elements has zeros.
    """
    octave = np.zeros(len(element), np.int64)
    parts, left = [], np.arange(len(element))
    while len(left):
        parts.append((left, octave[left].copy()))
        octave[left] += 1
        left = left[weight[left] > 2.0 ** (octave[left] - 1)]
    rows, octave = (np.concatenate(x) for x in zip(*parts)) if parts else (octave, octave)
    bag, weight = bag[rows], weight[rows]
    low = np.where(octave > 0, 2.0 ** (octave - 1), 0)
    width = np.maximum(low, 1)
    state = mixed(element[rows] + octave.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    rate = registers * width
    time = -np.log(uniform(state)) / rate
    total = np.bincount(bag, width, bags)
    # By this time all registers of a bag are likely to have a point; bags that lack some go on.
    until = (np.log(registers) + 3) / np.maximum(total, 1)
    first = np.full(bags * registers, np.inf)
    value = np.zeros(bags * registers, np.uint64)
    live = np.arange(len(bag))
    while len(live):
        now = live[time[live] <= until[bag[live]]]
        while len(now):
            point = mixed(state[now] + np.uint64(1))
            counts = low[now] + width[now] * uniform(mixed(point)) <= weight[now]
            at = bag[now] * registers + (point % np.uint64(registers)).astype(np.int64)
            at, when, point = at[counts], time[now][counts], point[counts]
            np.minimum.at(first, at, when)
            won = first[at] == when
            value[at[won]] = point[won]
            state[now] = mixed(state[now] + np.uint64(2))
            time[now] -= np.log(uniform(state[now])) / rate[now]
            now = now[time[now] <= until[bag[now]]]
        open_bags = np.isinf(first.reshape(bags, registers)).any(1)
        live = live[open_bags[bag[live]]]
        until *= 2
    return value.reshape(bags, registers)
