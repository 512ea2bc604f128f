"""Deterministic, stratified train/validation/test split with exact sizes.

Each class is ordered by a seeded hash of the applicant key, and each split takes a contiguous
hash range. No sort is needed: range boundaries are found by counting hash prefixes, after which
a row's split is a SQL expression of its key and label.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.models.run import ModelRun
from loanloom.operators.matrix import feature_matrix, filter_labelled
from loanloom.sources.catalog import APPLICANT_KEY, APPLICATIONS, LABEL
from loanloom.sources.tables import TableLoader

_DIGEST_LENGTH = 32
# Each pass counts at most 16 ** 3 prefixes for each of the four split boundaries.
_DIGITS_PER_PASS = 3


class ClassCounts(NamedTuple):
    """Row counts per class, indexed by label."""

    n_repaid: int
    n_defaults: int

    @property
    def n_rows(self) -> int:
        return self.n_repaid + self.n_defaults

    @property
    def default_rate(self) -> float | None:
        return self.n_defaults / self.n_rows if self.n_rows else None

    @property
    def default_weight(self) -> float | None:
        """The class weight for defaults that balances the two classes."""
        return self.n_repaid / self.n_defaults if self.n_defaults else None

    def draw(self, share: Fraction) -> tuple[ClassCounts, ClassCounts]:
        """Return the counts of a stratified sample (size rounded up) and of the remaining rows."""
        size = math.ceil(share * self.n_rows)
        defaults = (
            (2 * size * self.n_defaults + self.n_rows) // (2 * self.n_rows)
            if size
            else 0
        )
        sample = ClassCounts(size - defaults, defaults)
        return sample, ClassCounts(
            self.n_repaid - sample.n_repaid, self.n_defaults - defaults
        )


@dataclass(frozen=True)
class SplitSettings:
    val_share: float = 0.2
    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.val_share, self.test_share) < 0
            or self.val_share + self.test_share >= 1
        ):
            raise ValueError(f"the shares must leave rows for training: {self}")

    @classmethod
    def of_run(cls, run: ModelRun) -> SplitSettings:
        """Return the settings a run was trained with, or the defaults if none were recorded."""
        recorded = run.facts.get("split")
        return cls(**{**recorded, "seed": int(recorded["seed"])}) if recorded else cls()

    @property
    def digest(self) -> str:
        return f"md5(concat_ws(':', '{self.seed}', {APPLICANT_KEY}))"

    def sizes(self, class_counts: ClassCounts) -> dict[str, ClassCounts]:
        """Return class counts per split, allocating test first, then validation from the rest."""
        test_share = Fraction(str(self.test_share))
        val_share = Fraction(str(self.val_share))
        test, remaining = class_counts.draw(test_share)
        val, train = remaining.draw(val_share / (1 - test_share))
        return {"train": train, "val": val, "test": test}


DEFAULT_SPLIT = SplitSettings()


@dataclass(frozen=True)
class FittedSplit:
    """A fitted split. `last_prefixes` maps each (split, label) to the end of its hash range."""

    settings: SplitSettings
    sizes: dict[str, ClassCounts]
    last_prefixes: dict[tuple[str, int], str]

    def assign(self, applications: DataFrame) -> DataFrame:
        """Add `split_name`: 'train', 'val', 'test', or 'unlabelled'."""
        # Appending 'g' gives an exclusive upper bound for all hex digests with that prefix.
        holdout_cases = " ".join(
            f"WHEN {LABEL} = {label} AND _digest < '{prefix and prefix + 'g'}' THEN '{name}'"
            for (name, label), prefix in self.last_prefixes.items()
        )
        split_expr = f"CASE {holdout_cases} WHEN {LABEL} IN (0, 1) THEN 'train' ELSE 'unlabelled' END"
        hashed_df = applications.selectExpr("*", f"{self.settings.digest} AS _digest")
        return hashed_df.selectExpr("*", f"{split_expr} AS split_name").drop("_digest")

    def rows_of(self, applications: DataFrame, *split_names: str) -> DataFrame:
        """Return the applications in the given splits, with a `split_name` column."""
        assigned_df = self.assign(applications)
        return assigned_df.filter(assigned_df.split_name.isin(*split_names))


def count_classes(applications: DataFrame) -> ClassCounts:
    counts = applications.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)")
    return ClassCounts(*counts.first())


class _SplitBoundary(NamedTuple):
    """The end of a hash range, `n_inside` rows into the digests that start with `prefix`.

    An `n_inside` of 0 means the boundary is resolved and falls after all digests with that prefix.
    """

    label: int
    prefix: str
    n_inside: int

    def narrowed(self, prefix_counts: list[tuple[str, int]]) -> _SplitBoundary:
        remaining = self.n_inside
        for prefix, n_rows in sorted(prefix_counts):
            if remaining <= n_rows:
                is_resolved = remaining == n_rows or len(prefix) == _DIGEST_LENGTH
                return _SplitBoundary(
                    self.label, prefix, 0 if is_resolved else remaining
                )
            remaining -= n_rows
        raise RuntimeError("the applications changed while they were being split")


def fit_split(
    applications: DataFrame, settings: SplitSettings = DEFAULT_SPLIT
) -> FittedSplit:
    """Find split boundaries for the labelled applications in a few scans of their key and label.

    Rows with a duplicate key and label go to the same split, which can make the sizes inexact.
    """
    digests = filter_labelled(applications).selectExpr(
        LABEL, f"{settings.digest} AS digest"
    )
    counts = _count_longer_prefixes(digests, {(0, ""), (1, "")})
    sizes = settings.sizes(
        ClassCounts(*(sum(n for _, n in counts[label, ""]) for label in (0, 1)))
    )
    boundaries = {}
    for label in (0, 1):
        boundaries["test", label] = _SplitBoundary(label, "", sizes["test"][label])
        boundaries["val", label] = _SplitBoundary(
            label, "", sizes["test"][label] + sizes["val"][label]
        )
    while True:
        boundaries = {
            key: (
                boundary.narrowed(counts[boundary.label, boundary.prefix])
                if boundary.n_inside
                else boundary
            )
            for key, boundary in boundaries.items()
        }
        unresolved = {
            (boundary.label, boundary.prefix)
            for boundary in boundaries.values()
            if boundary.n_inside
        }
        if not unresolved:
            return FittedSplit(
                settings,
                sizes,
                {key: boundary.prefix for key, boundary in boundaries.items()},
            )
        counts = _count_longer_prefixes(digests, unresolved)


def build_split_features(
    load_table: TableLoader,
    split_names: Sequence[str],
    settings: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Build the feature matrix for the given splits, filtering out other rows before any join."""
    return fit_split(load_table(APPLICATIONS), settings).rows_of(
        feature_matrix(load_table), *split_names
    )


def _count_longer_prefixes(
    digests: DataFrame, parent_prefixes: set[tuple[int, str]]
) -> dict[tuple[int, str], list[tuple[str, int]]]:
    """Count rows by extended prefix for each (label, prefix). Prefixes must be of equal length."""
    length = max(len(prefix) for _, prefix in parent_prefixes)
    prefix_filter = " OR ".join(
        f"{LABEL} = {label} AND startswith(digest, '{prefix}')"
        for label, prefix in sorted(parent_prefixes)
    )
    prefixes = digests.filter(prefix_filter).selectExpr(
        LABEL, f"left(digest, {length + _DIGITS_PER_PASS}) AS prefix"
    )
    counts = defaultdict(list)
    for label, prefix, n_rows in prefixes.groupBy(LABEL, "prefix").count().collect():
        counts[label, prefix[:length]].append((prefix, n_rows))
    return counts
