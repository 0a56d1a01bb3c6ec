"""The study design and the questionnaire scale, as plain configuration.

Both are frozen dataclasses whose defaults describe the study this library was
written for: three on/off interventions and the ten-item System Usability Scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Design:
    """A 2^k between-subjects design.

    factors: column names of the boolean factor flags, in letter order.
    letters: one letter per factor; a cell label has the letter if the factor
        is on and "-" if it is off.
    cells: every cell label in canonical order (number of active factors, then
        factor position); cell_order is the index in this list.
    control: the label of the all-off control cell.
    """

    factors: tuple[str, ...] = ("hide_tests", "show_tries", "try_timer")
    letters: tuple[str, ...] = ("O", "C", "E")
    # Canonical cell order of the 2x2x2 design.
    cells: tuple[str, ...] = ("---", "O--", "-C-", "--E", "OC-", "O-E", "-CE", "OCE")
    control: str = "---"

    def factor_letter(self, factor: str) -> str:
        return self.letters[self.factors.index(factor)]


@dataclass(frozen=True)
class Band:
    lo: float
    hi: float
    label: str


@dataclass(frozen=True)
class Scale:
    """A Likert questionnaire scored like the System Usability Scale.

    Odd items are positively worded and contribute (answer - low); even items
    are negatively worded and contribute (high - answer); the total is scaled
    by multiplier.  bands are half-open [lo, hi) ranges of the adjective
    rating scale of Bangor, Kortum and Miller (2009); the top band also holds
    its upper end.  benchmark is the conventional average SUS score.
    """

    items: tuple[str, ...] = tuple(f"q{i}" for i in range(1, 11))
    low: float = 1.0
    high: float = 5.0
    multiplier: float = 2.5
    # Adjective bands of the usability score, lowest first (labels in Spanish).
    bands: tuple[Band, ...] = field(default_factory=lambda: (
        Band(0.0, 25.0, "Peor imaginable"),
        Band(25.0, 39.0, "Pobre"),
        Band(39.0, 52.0, "OK"),
        Band(52.0, 73.0, "Bueno"),
        Band(73.0, 86.0, "Excelente"),
        Band(86.0, 100.0, "Mejor imaginable"),
    ))
    benchmark: float = 68.0

    def is_reversed(self, item: str) -> bool:
        return self.items.index(item) % 2 == 1


DEFAULT_DESIGN = Design()
DEFAULT_SCALE = Scale()

# Two-sided 95% normal quantile used for every confidence interval.
Z95 = 1.96
