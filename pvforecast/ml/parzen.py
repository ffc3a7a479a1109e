"""Proposals for a hyperparameter search by tree-structured Parzen estimators.

The trials so far are split into a good part and the rest. New values are drawn
near those of good trials, and of several draws the one is taken that good
trials make most likely compared with the rest. Parameters that only exist with
certain values of another learn from the trials that had them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

FIRST_TRIALS = 10
GOOD_SHARE = 0.2
DRAWS = 24


@dataclass(frozen=True)
class Parameter:
    """A choice, or a range of numbers, perhaps whole or on a log scale.

    `when` names another parameter, earlier in the space, and the value it must have.
    """

    name: str
    choices: tuple[str, ...] = ()
    low: float = 0.0
    high: float = 1.0
    log: bool = False
    whole: bool = False
    when: tuple[str, str] | None = None

    def inward(self, value: float) -> float:
        return math.log(value) if self.log else value

    def outward(self, x: float) -> float:
        value = math.exp(x) if self.log else x
        value = min(max(value, self.low), self.high)
        return float(round(value)) if self.whole else float(value)


def _bells(centres: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """A mixture of bells: one for each centre, as wide as the gaps beside it, and a wide one over the whole range."""
    centres = np.sort(np.append(centres, (low + high) / 2))
    gaps = np.diff(np.concatenate([[low], centres, [high]]))
    widths = np.clip(np.maximum(gaps[:-1], gaps[1:]), (high - low) / min(100, 1 + len(centres)), high - low)
    widths[np.searchsorted(centres, (low + high) / 2)] = high - low
    return centres, widths


def _density(x: np.ndarray, centres: np.ndarray, widths: np.ndarray) -> np.ndarray:
    return (np.exp(-0.5 * ((x[:, None] - centres) / widths) ** 2) / widths).mean(axis=1)


def _propose(p: Parameter, good: list, rest: list, rng: np.random.Generator):
    if p.choices:
        counts = [np.array([1 + good.count(c) for c in p.choices], float)]
        return str(rng.choice(p.choices, p=counts[0] / counts[0].sum()))
    low, high = p.inward(p.low), p.inward(p.high)
    centres, others = (np.array([p.inward(v) for v in values]) for values in (good, rest))
    near, far = _bells(centres, low, high), _bells(others, low, high)
    which = rng.integers(0, len(near[0]), DRAWS)
    drawn = rng.normal(near[0][which], near[1][which])
    drawn = np.where((drawn < low) | (drawn > high), rng.uniform(low, high, DRAWS), drawn)
    ratio = _density(drawn, *near) / _density(drawn, *far)
    return p.outward(drawn[ratio.argmax()])


def propose(space: tuple[Parameter, ...], trials: list[tuple[dict, float]], rng: np.random.Generator) -> dict:
    """Values for the next trial, given the (values, score) of those so far; a higher score is better."""
    ranked = sorted(trials, key=lambda t: -t[1])
    cut = math.ceil(GOOD_SHARE * len(ranked))
    chosen: dict = {}
    for p in space:
        if p.when and chosen.get(p.when[0]) != p.when[1]:
            continue
        good, rest = ([values[p.name] for values, _ in part if p.name in values] for part in (ranked[:cut], ranked[cut:]))
        if len(trials) >= FIRST_TRIALS:
            chosen[p.name] = _propose(p, good, rest, rng)
        elif p.choices:
            chosen[p.name] = str(rng.choice(p.choices))
        else:
            chosen[p.name] = p.outward(rng.uniform(p.inward(p.low) - p.whole * 0.5, p.inward(p.high) + p.whole * 0.5))
    return chosen
