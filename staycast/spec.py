"""Specification of a labelled table, used by feature preparation and training."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles for a binary classification dataset.

    Attributes:
        label: The target column, holding booleans or true/false strings.
        features: The model's input columns, in feature vector order.
        flags: The subset of features encoded as Yes/No strings in the input.
        dropped: Columns removed during feature preparation. All other columns pass through.
        key: Optional customer identifier column. It need not be unique.
    """

    label: str
    features: tuple[str, ...]
    flags: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    key: str | None = None

    def __post_init__(self) -> None:
        if unknown_flags := set(self.flags) - set(self.features):
            raise ValueError(f"flags must be features: {sorted(unknown_flags)}")
        if overlap := set(self.features) & {self.key, self.label, *self.dropped}:
            raise ValueError(
                f"features cannot be the key, the label or dropped: {sorted(overlap)}"
            )

    @property
    def measurements(self) -> tuple[str, ...]:
        """The numeric (non-flag) feature columns."""
        return tuple(name for name in self.features if name not in self.flags)

    @property
    def keys(self) -> tuple[str, ...]:
        """The key column as a tuple, empty if there is no key."""
        return (self.key,) if self.key else ()
