"""Detection of changes made to a table, by any writer, since a job last read it."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.sinks.warehouse import Warehouse
from routelake.sources.paths import escape_glob


class Extent(NamedTuple):
    """A snapshot of a table's files: the latest modification time and a checksum of the listing."""

    newest: int = 0
    checksum: int = 0

    @classmethod
    def of(cls, warehouse: Warehouse, table: str, until: int | None = None) -> "Extent":
        """Snapshot a table's files, optionally up to time ``until``. A missing table has no files."""
        if (description := warehouse.describe(table)) is None:
            return cls()
        reader = warehouse.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(escape_glob(description.folder))
        modified_ms = _epoch_millis("modificationTime")
        if until is not None:
            files = files.filter(modified_ms <= until)
        fingerprint = F.concat_ws(
            " ", F.substring_index("path", "/", -1), "length", modified_ms
        )
        max_modified_ms, digest_sum = files.agg(
            F.max(modified_ms), _sum_of_digests(fingerprint)
        ).first()
        return cls(max_modified_ms or 0, int(digest_sum or 0))

    def is_intact(self, warehouse: Warehouse, table: str) -> bool:
        """Return whether the table's files still match this snapshot, ignoring newer files."""
        return self == Extent.of(warehouse, table, self.newest)

    def rows(self, table_df: DataFrame, since: "Extent | None" = None) -> DataFrame:
        """Filter a table scan to rows from this snapshot's files, excluding those in ``since``."""
        modified_ms = _epoch_millis("_metadata.file_modification_time")
        return table_df.filter(
            modified_ms.between(since.newest + 1 if since else 0, self.newest)
        )


def checksum(df: DataFrame) -> int:
    """Compute a content checksum that is independent of row order and file layout."""
    return int(df.agg(_sum_of_digests(F.to_json(F.struct("*")))).first()[0] or 0)


def _epoch_millis(column: str) -> Column:
    return F.unix_millis(F.col(column))


def _sum_of_digests(text: Column) -> Column:
    return F.sum(
        F.conv(F.substring(F.sha2(text, 256), 1, 16), 16, 10).cast("decimal(28, 0)")
    )
