"""Versioned output tables that support replace, append and upsert without a table format.

Each write goes to its own directory and becomes visible only once committed. An interrupted job
therefore leaves the previous version readable, partial writes are never read, and a labelled append
or upsert is applied at most once. No data is overwritten or deleted. External readers can find the
current directory of a replaced table by reading the name in its ``_current`` file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.operators.joins import join_null_safe, prefilter_by_keys
from waypost.operators.ranking import top_per_group
from waypost.schemas import BOOLEAN, INT, struct_of
from waypost.sources.files import Folder
from waypost.sources.ledger import VersionLog, Version

FULL = "full"
CHANGE = "change"
COMPACTED = "compacted"
REMOVED = "is_removed"
POINTER = "_current"
KEY_PREFIX = "_key-"
MAX_PENDING_CHANGES = 16


class MissingTable(LookupError):
    """Raised when accessing a table that has no committed version."""


@dataclass(frozen=True)
class FileFormat:
    """A file format with options shared by the reader and writer to keep them consistent."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON = FileFormat("json", {"ignoreNullFields": "false", "mode": "FAILFAST"})
# Numeric data needs no quoting or multiline parsing, so the files stay splittable across tasks.
NUMERIC_CSV = FileFormat(
    "csv", {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}
)
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
)


class VersionedTable:
    """A table consisting of its latest full snapshot plus any rows appended since."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.ledger = VersionLog(spark, self.path)

    def is_started(self) -> bool:
        """Return whether the path contains any table version, committed or not."""
        return bool(self.ledger.started())

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.ledger.committed())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.ledger.has(label)

    def latest(self) -> Version:
        """Return the latest committed version."""
        return self._live()[-1]

    def location(self) -> str:
        """Return the latest version's directory, where external readers find a replaced table's files."""
        return self._folder_of(self.latest())

    def superseded(self) -> list[str]:
        """Return the version directories older than the latest snapshot, which the owner may expire."""
        oldest_live_version = self._live()[0]
        return [
            self._folder_of(version)
            for version in self.ledger.started()
            if version < oldest_live_version
        ]

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._scan(self._live(), self.schema)

    def read_or_empty(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if nothing has been committed."""
        return self.read() if self.exists() else self._scan([], self.schema).limit(0)

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table contents by publishing ``df`` as a new snapshot."""
        version = self._write(self._declared(df), FULL, label, partition_by)
        Folder(self.spark, self.path).write_note(POINTER, version.name)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless a write with this label has already been committed."""
        if not self.has(label):
            self._write(self._declared(df), CHANGE, label)

    def _declared(self, df: DataFrame) -> DataFrame:
        return df if df.columns == self.schema.names else df.select(*self.schema.names)

    def _live(self) -> list[Version]:
        versions = self.ledger.committed()
        if not versions:
            raise MissingTable(f"nothing has been written to {self.path}")
        snapshot_index = max(
            (i for i, version in enumerate(versions) if version.kind != CHANGE),
            default=0,
        )
        return versions[snapshot_index:]

    def _folder_of(self, version: Version) -> str:
        return f"{self.path}/{version.name}"

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.options
        )
        return reader.schema(schema).load(
            [self._folder_of(version) for version in versions]
        )

    def _write(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> Version:
        with self.ledger.writing(kind, label) as version:
            writer = (
                self._stamp(df, version)
                .write.format(self.file_format.name)
                .mode("append")
            )
            writer.options(**self.file_format.options).partitionBy(*partition_by).save(
                self._folder_of(version)
            )
        return version

    def _stamp(self, df: DataFrame, version: Version) -> DataFrame:
        return df


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    Reads apply the pending changes to the latest snapshot, and the two are periodically
    compacted into a new snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    @classmethod
    def found_in(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> KeyedTable | None:
        """Open the table at ``path`` using the key marker written by ``upsert``, or return None if it is absent."""
        key_markers = Folder(spark, path).matches(f"{KEY_PREFIX}*")
        return (
            cls(spark, path, schema, key_markers[0].rsplit(KEY_PREFIX, 1)[1].split("-"))
            if key_markers
            else None
        )

    def read(self) -> DataFrame:
        """Read the current rows, with pending changes applied."""
        return self._merged(self._scan)

    def read_near(self, incoming_df: DataFrame, n_incoming: int) -> DataFrame:
        """Read the current rows for the keys in ``incoming_df``. The result may include other keys.

        Each file is prefiltered during the scan, so a small batch never shuffles a large table.
        Returns an empty DataFrame if nothing has been committed.
        """

        def scan_with_prefilter(
            versions: Sequence[Version], schema: StructType
        ) -> DataFrame:
            return prefilter_by_keys(
                self._scan(versions, schema), incoming_df, n_incoming, self.key
            )

        return (
            self._merged(scan_with_prefilter) if self.exists() else self.read_or_empty()
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or update one row per key; a row with ``is_removed`` set to true deletes its key.

        Columns outside the schema are stored in the change files, for use by ``changes_after``.
        """
        if label and self.has(label):
            return
        Folder(self.spark, self.path).make_folder(KEY_PREFIX + "-".join(self.key))
        self._write(df, CHANGE, label)
        if len(self._live()) > MAX_PENDING_CHANGES:
            self.compact()

    def compact(self) -> None:
        """Compact the pending changes into a new snapshot."""
        self._write(self.read(), COMPACTED, "")

    def changes_after(
        self, version_number: int, schema: StructType
    ) -> DataFrame | None:
        """Return the rows upserted after a version, or None if a later version has expired or is a full replace."""
        later_versions = [
            version
            for version in self.ledger.committed()
            if version.number > version_number
        ]
        is_expired = not set(later_versions) <= set(self.ledger.started())
        if is_expired or any(version.kind == FULL for version in later_versions):
            return None
        return self._scan(
            [version for version in later_versions if version.kind == CHANGE], schema
        )

    def _merged(
        self, scan: Callable[[Sequence[Version], StructType], DataFrame]
    ) -> DataFrame:
        live_versions = self._live()
        pending_versions = [
            version for version in live_versions if version.kind == CHANGE
        ]
        if not pending_versions:
            return scan(live_versions, self.schema)
        changes_df = scan(
            pending_versions,
            StructType(
                [*self.schema, *struct_of(**{REMOVED: BOOLEAN}, written_in=INT)]
            ),
        )
        if len(pending_versions) > 1:
            changes_df = top_per_group(
                changes_df, self.key, [F.desc("written_in")], 1, "age"
            )
        upserts_df = changes_df.filter(f"{REMOVED} IS NOT TRUE").select(
            *self.schema.names
        )
        if len(pending_versions) == len(live_versions):
            return upserts_df
        unchanged_df = join_null_safe(
            scan(live_versions[:1], self.schema),
            changes_df.select(*self.key),
            self.key,
            "left_anti",
        )
        return unchanged_df.unionByName(upserts_df)

    def _stamp(self, df: DataFrame, version: Version) -> DataFrame:
        return (
            df.withColumn("written_in", F.lit(version.number))
            if version.kind == CHANGE
            else df
        )
