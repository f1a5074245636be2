"""Versioned output folders, which make plain Parquet safe to replace and to update.

Each write goes to a new folder and counts only once a manifest with the next number names it. So
readers see all tables of one version or all of the next, a failed job changes nothing, and no file is
ever overwritten or deleted. Of two writers that start from the same version, the second to finish
fails. An update writes only the changed keys, as a part that readers lay over the earlier parts.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tremorlake.session import run_concurrently
from tremorlake.sources.files import Location
from tremorlake.sources.tables import literal_table

VERSION_DIGITS = 10
MANIFESTS = "_manifests"

# Parts are compacted when a table would exceed MAX_PARTS. A part is rewritten only once the later
# parts reach REWRITE_SHARE of its size, which keeps write amplification logarithmic.
MAX_PARTS = 12
REWRITE_SHARE = 0.25

# Parquet page row limit for sorted tables, which determines how much a point lookup reads.
ROWS_PER_SORTED_PAGE = 2_000

# Packed rows are sorted only within runs, so they use small row groups with Bloom filters for data skipping.
PACKED_ROW_GROUP_BYTES = 4 * 2**20
VALUES_PER_BLOOM_FILTER = 100_000


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table definition. Updates replace all rows with a matching `key`, or append if there is no key.

    With `sort_by`, files are range-partitioned on those columns so that lookups can skip most of them.

    With `packed_as`, rows that differ only in their single key column may be packed into one row, with
    their keys in an array column of that name. Packed rows must arrive in sorted runs and are written
    as is, without a shuffle. They are exploded to one row per key on read.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    packed_as: str | None = None

    @property
    def change_schema(self) -> str:
        """The schema of change records: `_part` is the part index and `_cleared` marks a tombstone."""
        return f"{self.schema}, _part int, _cleared boolean"

    def stored_schema(self, schema: str) -> StructType:
        """Parse a row or change schema, adding the key array column if the table supports packing."""
        struct_type = StructType.fromDDL(schema)
        return (
            struct_type.add(
                self.packed_as, ArrayType(struct_type[self.key[0]].dataType)
            )
            if self.packed_as
            else struct_type
        )

    def is_packed(self, df: DataFrame) -> bool:
        return self.packed_as is not None and self.packed_as in df.columns

    def conformed(self, df: DataFrame, schema: str) -> DataFrame:
        return df.to(
            self.stored_schema(schema)
            if self.is_packed(df)
            else StructType.fromDDL(schema)
        )

    def unpacked(self, df: DataFrame) -> DataFrame:
        if not self.packed_as:
            return df
        [key] = self.key
        return df.withColumn(
            key, F.explode(F.coalesce(self.packed_as, F.array(key)))
        ).drop(self.packed_as)


class Version:
    """An immutable snapshot of a location: its tables, version directory and job metadata."""

    def __init__(
        self, spark: SparkSession, root: str, name: str | None, manifest: Mapping
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.number: int = manifest.get("number", 0)
        self.parts: dict[str, list[str]] = dict(manifest.get("parts", {}))
        self.tables = {
            spec["name"]: Table(**spec) for spec in manifest.get("tables", [])
        }
        self.notes: dict[str, Any] = dict(manifest.get("notes", {}))

    @property
    def manifest(self) -> dict:
        tables = [asdict(table) for table in self.tables.values()]
        return {
            "number": self.number,
            "folder": self.name,
            "tables": tables,
            "parts": self.parts,
            "notes": self.notes,
        }

    @property
    def exists(self) -> bool:
        return self.name is not None

    def path(self, output: str) -> str:
        """Return this version's path for a non-table output, such as JSON or a model."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been published at {self.root}")
        return f"{self.root}/{self.name}/{output}"

    def has(self, table: Table) -> bool:
        return table.name in self.parts

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        parts = self.parts.get(table.name)
        if not parts:
            return literal_table(self.spark, table.schema)
        if len(parts) == 1 or not table.key:
            return table.unpacked(self._read_rows(table, parts))
        base_df = table.unpacked(self._read_rows(table, parts[:1]))
        delta_parts = parts[1:]
        unchanged_df = base_df.join(
            self._changed_keys(table, delta_parts), list(table.key), "left_anti"
        )
        return _drop_tombstones(self._newest_changes(table, delta_parts)).unionByName(
            unchanged_df
        )

    def read_summaries(
        self, table: Table, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the table and apply `aggregate_fn`, which must aggregate each key independently.

        The base part is aggregated before the deltas are merged in, so only its aggregates are shuffled.
        """
        parts = self.parts.get(table.name, [])
        if len(parts) < 2:
            return aggregate_fn(self.read(table))
        base_df = aggregate_fn(table.unpacked(self._read_rows(table, parts[:1])))
        delta_parts = parts[1:]
        # Unlike an anti join, an outer join is never pushed below the aggregation.
        flagged_df = base_df.join(
            self._changed_keys(table, delta_parts).withColumn("_hidden", F.lit(True)),
            [*table.key],
            "left",
        )
        unchanged_df = flagged_df.filter("_hidden IS NULL").drop("_hidden")
        return aggregate_fn(
            _drop_tombstones(self._newest_changes(table, delta_parts))
        ).unionByName(unchanged_df)

    def unused_folders(self) -> list[str]:
        """List older version directories that this version does not reference, for an operator to expire."""
        referenced = {
            part.partition("/")[0] for parts in self.parts.values() for part in parts
        }
        folders = Location(self.spark, self.root).names(
            "v" + "[0-9]" * VERSION_DIGITS + "-*"
        )
        older_folders = (
            name
            for name in folders
            if name < _version_label(self.number + 1) and name != self.name
        )
        return [
            f"{self.root}/{name}" for name in older_folders if name not in referenced
        ]

    def _read_rows(self, table: Table, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table.stored_schema(table.schema))
        return reduce(
            DataFrame.unionByName,
            (reader.parquet(f"{self.root}/{part}") for part in parts),
        )

    def _read_changes(self, table: Table, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table.stored_schema(table.change_schema))
        return reader.parquet(*(f"{self.root}/{part}" for part in parts))

    def _changed_keys(self, table: Table, parts: Sequence[str]) -> DataFrame:
        keys = table.unpacked(self._read_changes(table, parts)).select(*table.key)
        return keys.distinct() if table.packed_as else keys

    def _newest_changes(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """Return each key's change records from the latest part that contains it."""
        changes = table.unpacked(self._read_changes(table, parts))
        if len(parts) == 1:
            return changes
        recency_rank = F.rank().over(
            Window.partitionBy(*table.key).orderBy(F.desc("_part"))
        )
        return changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


class Draft(Version):
    """The uncommitted next version of a location. Reads include its own writes."""

    def __init__(self, spark: SparkSession, root: str, number: int, inherited: Mapping):
        super().__init__(
            spark,
            root,
            f"{_version_label(number)}-{uuid.uuid4().hex[:8]}",
            {**inherited, "number": number},
        )
        self._folder_numbers = count(1)

    def create(self, table: Table) -> None:
        """Register an empty table."""
        self.tables[table.name] = table
        self.parts[table.name] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        self.create(table)
        return self._add_rows(table, df)

    def update(
        self, table: Table, df: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, delete keys that appear only in `clear`, and return the written rows."""
        if not self.parts.get(table.name):
            return self.replace(table, df)
        if len(self.parts[table.name]) >= MAX_PARTS:
            self._merge_parts(table)
        if not table.key:
            return self._add_rows(table, df)
        changes = df.withColumn("_cleared", F.lit(False))
        if clear is not None:
            changes = changes.unionByName(
                clear.selectExpr(*table.key, "true AS _cleared"),
                allowMissingColumns=True,
            )
        return _drop_tombstones(self._add_changes(table, changes))

    def _merge_parts(self, table: Table) -> None:
        parts = self.parts[table.name]
        sizes = [Location(self.spark, f"{self.root}/{part}").size() for part in parts]
        compaction_candidates = (
            i
            for i in range(len(parts) - 1)
            if sum(sizes[i + 1 :]) >= REWRITE_SHARE * sizes[i]
        )
        start = next(compaction_candidates, len(parts) - 2)
        if start == 0:
            self.replace(table, self.read(table))
            return
        self.parts[table.name] = parts[:start]
        if table.key:
            self._add_changes(table, self._newest_changes(table, parts[start:]))
        else:
            self._add_rows(table, self._read_rows(table, parts[start:]))

    def _add_rows(self, table: Table, df: DataFrame) -> DataFrame:
        df = table.conformed(df, table.schema)
        if table.sort_by and not table.is_packed(df):
            df = df.repartitionByRange(*table.partition_by, *table.sort_by)
        elif table.partition_by:
            # Unlike repartition, the rebalance hint splits skewed partitions.
            df = df.hint("rebalance", *table.partition_by)
        return self._read_rows(table, [self._add_part(table, df, table.partition_by)])

    def _add_changes(self, table: Table, changes: DataFrame) -> DataFrame:
        delta_df = changes.withColumn("_part", F.lit(len(self.parts[table.name])))
        return self._read_changes(
            table,
            [self._add_part(table, table.conformed(delta_df, table.change_schema))],
        )

    def _add_part(
        self, table: Table, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        options = (
            {"parquet.page.row.count.limit": ROWS_PER_SORTED_PAGE}
            if table.sort_by
            else {}
        )
        if table.is_packed(df):
            options |= _parquet_dictionary_options(table)
        elif table.sort_by:
            df = df.sortWithinPartitions(*partition_by, *table.sort_by)
        part = f"{self.name}/{table.name}-{next(self._folder_numbers)}"
        df.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.root}/{part}"
        )
        self.parts[table.name] = [*self.parts[table.name], part]
        return part


def load_current_version(spark: SparkSession, root: str) -> Version:
    """Load the latest version at `root`, or an empty one. Version numbers are contiguous, so no listing is needed."""

    def is_missing(number: int) -> bool:
        return not _manifest_file(spark, root, number).exists()

    upper_bound = next(2**exponent for exponent in count() if is_missing(2**exponent))
    return load_version(
        spark,
        root,
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1,
    )


def load_version(spark: SparkSession, root: str, number: int) -> Version:
    """Load a version by number; version 0 is the empty initial state."""
    manifest = (
        json.loads(_manifest_file(spark, root, number).read_text()) if number else {}
    )
    return Version(spark, root, manifest.get("folder"), manifest)


@contextmanager
def next_version(
    spark: SparkSession, root: str, based_on: int | None = None
) -> Iterator[Draft]:
    """Yield a draft version and commit it only if the block exits without an error.

    The draft inherits the tables and metadata of the current version, or of version `based_on` if given.
    Raises FileExistsError if another writer has committed in the meantime.
    """
    current = load_current_version(spark, root)
    if not current.exists:
        Location(spark, f"{root}/{MANIFESTS}").create_folder()
    base = current if based_on is None else load_version(spark, root, based_on)
    draft = Draft(spark, root, current.number + 1, base.manifest)
    yield draft
    _manifest_file(spark, root, draft.number).create(
        json.dumps(draft.manifest, indent=2)
    )


def publish(root: str, tables: Mapping[Table, DataFrame]) -> Version:
    """Atomically overwrite the given tables at `root`."""
    spark = next(iter(tables.values())).sparkSession
    with next_version(spark, root) as draft:
        run_concurrently(
            spark, *(partial(draft.replace, table, df) for table, df in tables.items())
        )
    return draft


def is_versioned(spark: SparkSession, root: str) -> bool:
    return Location(spark, f"{root}/{MANIFESTS}").exists()


def _version_label(number: int) -> str:
    return f"v{number:0{VERSION_DIGITS}d}"


def _manifest_file(spark: SparkSession, root: str, number: int) -> Location:
    return Location(spark, f"{root}/{MANIFESTS}/{_version_label(number)}.json")


def _parquet_dictionary_options(table: Table) -> dict[str, int]:
    """Return write options that fit all keys of a row group in the Parquet dictionary, so each is stored once."""
    size_options = {
        "parquet.block.size": PACKED_ROW_GROUP_BYTES,
        "parquet.dictionary.page.size": 2 * PACKED_ROW_GROUP_BYTES,
    }
    return size_options | {
        f"parquet.bloom.filter.expected.ndv#{name}": VALUES_PER_BLOOM_FILTER
        for name in table.sort_by[:1]
    }


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _cleared").drop("_part", "_cleared")
