"""Small synthetic sales datasets with known properties, and a deterministic stub learner."""

import math
import random
from dataclasses import dataclass

from shelfcast.models.linear import LinearModel

# Covers a duplicate key, a zero median (December sell-out), a gap (A in January), a month missing
# for all items (February), a null measure and an item whose history starts late (C).
TINY_SALES = [
    ("A", 2020, 11, 10, 8),
    ("A", 2020, 11, 30, 12),
    ("B", 2020, 11, 40, 0),
    ("A", 2020, 12, 20, 0),
    ("B", 2020, 12, 60, 0),
    ("C", 2020, 12, 10, 6),
    ("B", 2021, 1, 50, 20),
    ("A", 2021, 3, 40, 10),
    ("B", 2021, 3, None, 30),
    ("C", 2021, 3, 80, 50),
]


def make_seasonal_sales(items: int = 30, months: int = 24) -> list[tuple]:
    """Generate seasonal sales from January 2020, with sell-in at 1.2x sell-out and a few gaps."""
    rng = random.Random(3)
    rows = []
    for item in range(items):
        for offset in range(months):
            year, month = 2020 + offset // 12, offset % 12 + 1
            sellout = (
                100
                + 10 * item
                + 30 * math.sin(2 * math.pi * month / 12)
                + rng.gauss(0, 3)
            )
            if rng.random() > 0.05:
                rows.append(
                    (
                        f"item{item:02d}",
                        year,
                        month,
                        round(1.2 * sellout),
                        round(sellout),
                    )
                )
    return rows


STUB_WEIGHTS = {"deep": 0.9, "depthwise": 1.1, "absolute": 0.8}


@dataclass(frozen=True)
class StubLearner:
    """Stub that scales its last input if that is a prediction column, otherwise the task's measure.

    A stacked ensemble of these fits instantly, and each member's expected output is known exactly.
    """

    weight: float
    record: list

    def fit(self, data, settings) -> LinearModel:
        self.record.append(data)
        last_input = data.task.inputs[-1]
        return LinearModel(
            {last_input if "preds" in last_input else data.task.measure: self.weight}
        )
