"""Comparison settings: paired replicate columns and significance cutoffs."""

from collections.abc import Sequence
from dataclasses import dataclass

Keys = Sequence[str]
"""Names of the key columns that identify a comparison. Their values must not be null."""

STUDY_KEYS: Keys = ("study_id",)


class InvalidInput(ValueError):
    """Raised when a design, cutoff or table is invalid for analysis."""


@dataclass(frozen=True)
class Design:
    """Replicate columns of the two conditions, paired by position.

    ``cohort_names`` label the samples in the PCA plot (``SEN1``), and ``heatmap_prefixes`` label
    them in the heatmap (``CIS/S-1``).
    """

    control: Sequence[str] = ("s1", "s2", "s3")
    case: Sequence[str] = ("r1", "r2", "r3")
    cohort_names: tuple[str, str] = ("SEN", "RES")
    heatmap_prefixes: tuple[str, str] = ("CIS/S-", "CIS/R-")

    def __post_init__(self) -> None:
        if not self.control or len(self.control) != len(self.case):
            raise InvalidInput(
                "control and case need the same number of columns, at least one"
            )
        if len(set(self.samples)) < len(self.samples):
            raise InvalidInput(f"a replicate column is named twice in {self.samples}")

    @property
    def samples(self) -> list[str]:
        """All replicate columns, controls first. The other list properties follow this order."""
        return [*self.control, *self.case]

    @property
    def replicates(self) -> list[int]:
        return [*range(1, len(self.control) + 1)] * 2

    @property
    def cohorts(self) -> list[str]:
        return [name for name in self.cohort_names for _ in self.control]

    @property
    def sample_labels(self) -> list[str]:
        return self._numbered(self.cohort_names)

    @property
    def heatmap_labels(self) -> list[str]:
        return self._numbered(self.heatmap_prefixes)

    def _numbered(self, prefixes: Sequence[str]) -> list[str]:
        return [
            f"{prefix}{n + 1}" for prefix in prefixes for n in range(len(self.control))
        ]


@dataclass(frozen=True)
class Cutoffs:
    """A protein is significant if its p-value is below ``p`` and its absolute log2 fold change
    is at least ``log2fc``. An interaction is confident if it scores at least ``interaction_score``.
    """

    p: float = 0.1
    log2fc: float = 0.585
    interaction_score: float = 0.7

    def __post_init__(self) -> None:
        if not 0 < self.p <= 1:
            raise InvalidInput(f"the p-value cutoff must lie in (0, 1], not {self.p}")
        if not self.log2fc >= 0:
            raise InvalidInput(
                f"the fold change cutoff must be zero or more, not {self.log2fc}"
            )


DEFAULT_DESIGN = Design()
DEFAULT_CUTOFFS = Cutoffs()

FDR_CUTOFFS = Cutoffs(p=0.1, log2fc=1.5)
"""Significance cutoffs for FDR-adjusted p-values."""

WELCH_CUTOFFS = Cutoffs(p=0.1, log2fc=0.58)
"""Significance cutoffs for Welch's unpaired t-test and the ratio-based fold change."""
