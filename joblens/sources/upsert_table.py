"""Keyed upserts into a Parquet table, at a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from joblens import files
from joblens.operators.dedup import keep_last
from joblens.operators.reshape import join_null_safe, empty_table, union_all
from joblens.sources import skipping
from joblens.sources.manifest import (
    PARTITION,
    PLACE,
    POSITION_BITS,
    Manifest,
    Part,
    partitions_for_spans,
)
from joblens.sources.versions import Version, VersionedFolder

PARTITION_ROWS = 500_000

_LOOKUP, _REMOVED = "_lookup", "_removed"
# Compaction rewrites a partition's base files once the ratio of change rows to base rows reaches this threshold.
_REWRITE_THRESHOLD = 0.25
_FULL_HASH_RANGE = skipping.Span(0, (1 << POSITION_BITS) - 1)
# Minimum number of hash prefix bits used to bucket lookup keys, regardless of the partition count.
_LOOKUP_DEPTH = 12


@dataclass(eq=False)
class UpsertTable:
    """A merge-on-read table with one row per key. Hash partitions of about ``partition_rows`` rows split as it grows.

    An upsert writes only its own rows, which become visible once a new `Manifest` is committed, so a failed write
    leaves the table unchanged. `read_matching` scans only the partitions for the requested keys. Files are sorted by
    hash, so looking up a few hundred keys reads about one page per key. Each partition is compacted independently
    after ``most_changes`` upserts: its change files are merged together, or into the base files if they are large
    relative to the base.

    Rows are partitioned and looked up by ``lookup`` if set, and otherwise by their key. The key must determine the
    value of ``lookup``. A new table has 2 ** ``first_depth`` partitions.

    Files written by this instance are deleted one compaction after they are superseded, giving active readers time to
    finish. Files from earlier runs are retained.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    lookup: Column | None = None
    partition_rows: int = PARTITION_ROWS
    most_changes: int = 8
    first_depth: int = 2
    _own: _WrittenFileTracker = field(
        default_factory=lambda: _WrittenFileTracker(), init=False, repr=False
    )

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def manifest(self, version: int | None = None) -> Manifest:
        return (
            self._latest()[1]
            if version is None
            else Manifest.from_json(self._versions.find(version).content)
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or an earlier ``version`` that is still retained."""
        manifest = self.manifest(version)
        return self._live(manifest, manifest.parts).select(*manifest.schema.names)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on ``lookup`` if set, otherwise on the key. Reads ``keys_df`` twice."""
        manifest = self.manifest()
        keys_df = self._placed(keys_df)
        spans = skipping.occupied_spans(
            keys_df, PLACE, POSITION_BITS - max(manifest.depth, _LOOKUP_DEPTH)
        )
        df = self._live(
            manifest,
            manifest.covering(spans),
            skipping.build_span_predicate(PLACE, spans, _FULL_HASH_RANGE),
        )
        matched_df = join_null_safe(
            df,
            keys_df.select(*self._placed_by).distinct(),
            self._placed_by,
            "left_semi",
        )
        return matched_df.select(*manifest.schema.names)

    def count(self) -> int:
        """Return the row count. If the manifest does not record it, scan only the partitions with change files."""
        manifest = self.manifest()
        if manifest.live_rows is not None:
            return manifest.live_rows
        uncompacted_parts = _parts_of_changed_partitions(manifest)
        return (
            _count_rows(set(manifest.parts) - uncompacted_parts)
            + self._live(manifest, uncompacted_parts).count()
        )

    def changes_since(self, old_manifest: Manifest) -> DataFrame:
        """Return the key and the ``old`` and ``new`` structs of each changed row, scanning only modified partitions."""
        manifest = self.manifest()
        spans = [part.span for part in set(manifest.parts) ^ set(old_manifest.parts)]
        depth = max(manifest.depth, old_manifest.depth)
        partition_filter = expr(
            f"{PARTITION} IN ({', '.join(map(str, [-1, *partitions_for_spans(spans, depth)]))})"
        )
        snapshot_dfs = [
            self._live(snapshot, snapshot.covering(spans))
            .withColumn(PARTITION, _partition_id(depth))
            .filter(partition_filter)
            .select(*self.keys, struct(*snapshot.schema.names).alias(side))
            for side, snapshot in (("old", old_manifest), ("new", manifest))
        ]
        paired_df = (
            union_all(snapshot_dfs)
            .groupBy(*self.keys)
            .agg(*[first(side, True).alias(side) for side in ("old", "new")])
        )
        return paired_df.filter(~col("old").eqNullSafe(col("new")))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys. It is evaluated once and may read this table."""
        version = self._versions.latest()
        manifest = Manifest(
            df.schema.toNullable(),
            version.content["depth"] if version else self.first_depth,
        )
        parts = self._write(manifest, self._placed(df), is_change=False)
        self._commit(version, replace(manifest, live_rows=_count_rows(parts)), parts)
        self._compact_around(parts)

    def upsert(
        self,
        df: DataFrame,
        removed_keys: DataFrame | None = None,
        growth: int | None = None,
    ) -> None:
        """Upsert ``df``, which must have unique keys, and delete ``removed_keys``. The operation is idempotent.

        New columns are added to the schema and read as null in existing rows, without rewriting their files. Pass the
        net change in row count as ``growth``, if known, so that `count` can avoid a scan.
        """
        if not self.exists():
            self.replace(df)
            return
        version, manifest = self._latest()
        manifest = manifest.widened(df.schema)
        change_dfs = [
            self._placed(df.to(manifest.schema)).withColumn(_REMOVED, lit(False))
        ]
        if removed_keys is not None:
            change_dfs.append(self._removals(removed_keys))
        self._change(version, manifest, change_dfs, growth)

    def delete(self, keys_df: DataFrame, growth: int | None = None) -> None:
        """Delete rows by key, using only the key and lookup columns of ``keys_df``. See `upsert` for ``growth``."""
        self._change(*self._latest(), [self._removals(keys_df)], growth)

    def compact(self) -> None:
        """Merge all change files into base files to speed up reads. Partitions without changes are not rewritten."""
        version, manifest = self._latest()
        self._rewrite(version, manifest, _parts_of_changed_partitions(manifest))

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    @property
    def _placed_by(self) -> Sequence[str]:
        return self.keys if self.lookup is None else [_LOOKUP]

    def _placed(self, df: DataFrame) -> DataFrame:
        df = (
            df
            if self.lookup is None
            else df.withColumn(_LOOKUP, self.lookup.cast("string"))
        )
        return df.withColumn(
            PLACE,
            shiftrightunsigned(xxhash64(*self._placed_by), 64 - POSITION_BITS).cast(
                "int"
            ),
        )

    def _removals(self, keys_df: DataFrame) -> DataFrame:
        columns = dict.fromkeys([*self.keys, *self._placed_by, PLACE])
        return self._placed(keys_df).select(*columns, lit(True).alias(_REMOVED))

    def _latest(self) -> tuple[Version, Manifest]:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return version, Manifest.from_json(version.content)

    def _scan(
        self,
        manifest: Manifest,
        parts: Collection[Part],
        hash_filter: Column | None = None,
    ) -> DataFrame:
        schema = (
            StructType(list(manifest.schema))
            .add(_LOOKUP, "string")
            .add(PLACE, "integer")
            .add(_REMOVED, "boolean")
        )
        paths = [files.join(self.path, part.commit, part.folder) for part in parts]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )
        return df if hash_filter is None else df.filter(hash_filter)

    def _last_of(self, changes_df: DataFrame) -> DataFrame:
        with_commit_df = changes_df.withColumn("_commit", col("_metadata.file_path"))
        return keep_last(with_commit_df, self.keys, ["_commit"]).drop("_commit")

    def _live(
        self,
        manifest: Manifest,
        parts: Collection[Part],
        hash_filter: Column | None = None,
    ) -> DataFrame:
        """Return the current rows in ``parts`` that match ``hash_filter``. Only valid for keys no other part covers."""
        df = self._scan(
            manifest, [part for part in parts if not part.is_change], hash_filter
        )
        if _change_parts(parts):
            changes_df = self._scan(manifest, _change_parts(parts), hash_filter)
            unchanged_df = join_null_safe(
                df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged_df.union(self._last_of(changes_df).filter(~col(_REMOVED)))
        return df.drop(_REMOVED)

    def _change(
        self,
        version: Version,
        manifest: Manifest,
        change_dfs: Sequence[DataFrame],
        growth: int | None,
    ) -> None:
        if parts := self._write(manifest, union_all(change_dfs), is_change=True):
            self._commit(
                version,
                replace(
                    manifest,
                    live_rows=None if growth is None else self.count() + growth,
                ),
                parts,
            )
            self._compact_around(parts)

    def _write(self, manifest: Manifest, df: DataFrame, is_change: bool) -> list[Part]:
        # Rebalance so that small partitions produce a single file and large ones are split across tasks.
        rebalanced_df = df.withColumn(PARTITION, _partition_id(manifest.depth)).hint(
            "rebalance", col(PARTITION)
        )
        writer = rebalanced_df.sortWithinPartitions(PARTITION, PLACE).write.options(
            **skipping.WRITE_OPTIONS
        )
        with self._versions.new_data() as folder:
            writer.parquet(folder.path, "append", partitionBy=PARTITION)
            written_df = self.spark.read.schema(
                f"{PLACE} int, {PARTITION} int"
            ).parquet(folder.path)
            row_counts = sorted(written_df.groupBy(PARTITION).count().collect())
        parts = [
            Part(folder.name, manifest.depth, partition_id, count, is_change)
            for partition_id, count in row_counts
        ]
        self._own.add(folder, parts)
        return parts

    def _commit(
        self,
        expected_version: Version | None,
        manifest: Manifest,
        added: Collection[Part],
        dropped: Collection[Part] = (),
    ) -> None:
        manifest = manifest.with_parts(added, dropped, self.partition_rows)
        self._own.tidy(
            self._versions.advance(expected_version, manifest.to_json()), manifest.parts
        )

    def _compact_around(self, written_parts: Collection[Part]) -> None:
        """Check the partitions just written to, splitting oversized ones and compacting those with too many changes."""
        (version, manifest), written_parts = self._latest(), set(written_parts)
        parts_to_rewrite, changes_to_merge = set(), set()
        for parts in filter(written_parts.intersection, manifest.partitions()):
            changes = _change_parts(parts)
            needs_compaction = (
                len({part.commit for part in changes}) >= self.most_changes
            )
            needs_split = _count_rows(parts) > self.partition_rows and any(
                part.depth < manifest.depth for part in parts
            )
            if needs_split or (
                needs_compaction
                and _count_rows(changes)
                >= _REWRITE_THRESHOLD * (_count_rows(parts) - _count_rows(changes))
            ):
                parts_to_rewrite.update(parts)
            elif needs_compaction:
                changes_to_merge.update(changes)
        self._rewrite(version, manifest, parts_to_rewrite, changes_to_merge)

    def _rewrite(
        self,
        version: Version,
        manifest: Manifest,
        parts_to_rewrite: Collection[Part],
        changes_to_merge: Collection[Part] = (),
    ) -> None:
        added = []
        if parts_to_rewrite:
            added += self._write(
                manifest, self._live(manifest, parts_to_rewrite), is_change=False
            )
        if changes_to_merge:
            added += self._write(
                manifest,
                self._last_of(self._scan(manifest, changes_to_merge)),
                is_change=True,
            )
        if parts_to_rewrite or changes_to_merge:
            self._commit(
                version, manifest, added, {*parts_to_rewrite, *changes_to_merge}
            )


class _WrittenFileTracker:
    """Tracks the files written by one table instance, so that cleanup deletes only its own superseded files."""

    def __init__(self) -> None:
        self._parts: dict[files.TempDirectory, set[Part]] = {}
        self._pointers: list[files.OwnFile] = []
        self._superseded: set[Part] = set()
        self._superseded_pointers = 0

    def add(self, folder: files.TempDirectory, parts: Collection[Part]) -> None:
        if parts:
            self._parts[folder] = set(parts)
        else:
            folder.remove()

    def tidy(self, pointer: files.OwnFile, active_parts: Collection[Part]) -> None:
        """Track ``pointer``. If it supersedes any parts, delete the previously superseded parts and their pointers."""
        newly_superseded = (
            set()
            .union(*self._parts.values())
            .difference(active_parts, self._superseded)
        )
        if newly_superseded:
            for _ in range(self._superseded_pointers):
                self._pointers.pop(0).remove()
            for folder, parts in list(self._parts.items()):
                for part in parts & self._superseded:
                    folder.remove_child(part.folder)
                self.add(folder, self._parts.pop(folder) - self._superseded)
            self._superseded, self._superseded_pointers = newly_superseded, len(
                self._pointers
            )
        self._pointers.append(pointer)


def _partition_id(depth: int) -> Column:
    return shiftright(PLACE, POSITION_BITS - depth)


def _parts_of_changed_partitions(manifest: Manifest) -> set[Part]:
    """Return all parts of the partitions that have change files."""
    return {
        part
        for parts in manifest.partitions()
        if _change_parts(parts)
        for part in parts
    }


def _change_parts(parts: Collection[Part]) -> list[Part]:
    return [part for part in parts if part.is_change]


def _count_rows(parts: Collection[Part]) -> int:
    return sum(part.rows for part in parts)
