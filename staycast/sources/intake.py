"""Storage for CSV validation results: accepted and quarantined records.

A single write produces both partitions, ``outcome=accepted`` and ``outcome=quarantine``, so the
files are parsed once and neither can exist without the other. Each is subpartitioned by
``split_name``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.records import REJECTION_COLUMNS, get_rejected_records
from staycast.sources.store import write_table

PARTITION_COLUMNS = ("outcome", "split_name")

_SAFE_PARTITION_PATTERN = r"\A[a-z][a-z0-9_-]{0,63}\z"


def to_storage_layout(validated: DataFrame) -> DataFrame:
    """Prepare validated records for a write partitioned by ``PARTITION_COLUMNS``.

    Split names that are unsafe as partition values, such as empty or very long ones, map to the
    ``other`` partition. The original value is preserved in ``other_split_name``.
    """
    is_valid = F.col("reason").isNull()
    split = F.col("split_name")
    is_partition_safe = split.rlike(_SAFE_PARTITION_PATTERN)
    return validated.withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            "other_split_name": F.when(~is_partition_safe, split),
            "split_name": F.when(is_partition_safe, split).otherwise("other"),
            "outcome": F.when(is_valid, "accepted").otherwise("quarantine"),
        }
    )


@dataclass(frozen=True)
class Intake:
    """Validated records stored in the layout produced by ``to_storage_layout``."""

    stored: DataFrame

    @classmethod
    def write(cls, validated: DataFrame, path: str) -> "Intake":
        """Write validated records to a new folder."""
        return cls(write_table(to_storage_layout(validated), path, PARTITION_COLUMNS))

    def accepted(self) -> DataFrame:
        """Return the valid records with their origin columns and typed values."""
        return self._part("accepted").drop(*REJECTION_COLUMNS)

    def accepted_in(self, split: str) -> DataFrame:
        """Return a split's valid records via partition pruning. Its name must be partition-safe."""
        return Intake(self.stored.filter(F.col("split_name") == split)).accepted()

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their raw text and rejection reason."""
        return get_rejected_records(self._part("quarantine"))

    def counts(self) -> DataFrame:
        """Count records by split, outcome and reason."""
        columns = ["split_name", "outcome", "reason"]
        return self.stored.groupBy(*columns).count().orderBy(*columns)

    def _part(self, outcome: str) -> DataFrame:
        return (
            self.stored.filter(F.col("outcome") == outcome)
            .withColumn("split_name", F.coalesce("other_split_name", "split_name"))
            .drop("outcome", "other_split_name")
        )
