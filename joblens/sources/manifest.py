"""Manifest that maps an upserted table's files to key hash ranges, so that a batch can skip unrelated files.

Each row has a key hash, `PLACE`, whose first ``depth`` bits are its partition number. The depth increases as the table
grows, but existing files are not rewritten until compaction: a file written at the previous depth simply covers two
partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql.types import StructType

from joblens.sources.skipping import Span

PLACE, PARTITION = "_place", "_partition"
POSITION_BITS = 30


class Part(NamedTuple):
    """The files written by one commit for one partition: either change files or the base files they apply to."""

    commit: str
    depth: int
    number: int
    rows: int
    is_change: bool

    @property
    def folder(self) -> str:
        return f"{PARTITION}={self.number}"

    @property
    def span(self) -> Span:
        """The range of key hashes covered by this part."""
        width = 1 << (POSITION_BITS - self.depth)
        return Span(self.number * width, (self.number + 1) * width - 1)


@dataclass(frozen=True)
class Manifest:
    """A snapshot of table metadata. ``live_rows`` is the row count, if known without scanning the table."""

    schema: StructType
    depth: int = 0
    parts: tuple[Part, ...] = ()
    live_rows: int | None = 0

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Manifest:
        parts = tuple(
            Part(commit, *part)
            for commit, commit_parts in data["commits"].items()
            for part in commit_parts
        )
        return cls(
            StructType.fromJson(data["schema"]), data["depth"], parts, data["live_rows"]
        )

    def to_json(self) -> dict[str, Any]:
        commits = defaultdict(list)
        for part in self.parts:
            commits[part.commit].append(part[1:])
        return dict(
            schema=self.schema.jsonValue(),
            depth=self.depth,
            live_rows=self.live_rows,
            commits=commits,
        )

    def covering(self, spans: Collection[Span]) -> list[Part]:
        """Return the parts that overlap the given key hash ranges."""
        partitions_by_depth = {
            depth: partitions_for_spans(spans, depth)
            for depth in {part.depth for part in self.parts}
        }
        return [
            part
            for part in self.parts
            if part.number in partitions_by_depth[part.depth]
        ]

    def partitions(self) -> list[list[Part]]:
        """Split the parts into the smallest groups with disjoint key hash ranges, for independent compaction."""
        existing_partitions = {(part.depth, part.number) for part in self.parts}
        groups = defaultdict(list)
        for part in self.parts:
            enclosing_partitions = (
                (depth, part.number >> (part.depth - depth))
                for depth in range(part.depth + 1)
            )
            groups[
                next(filter(existing_partitions.__contains__, enclosing_partitions))
            ].append(part)
        return list(groups.values())

    def widened(self, schema: StructType) -> Manifest:
        """Return a copy with any new columns from ``schema`` appended. Names are case-insensitive, as in Spark."""
        existing_names = {name.lower() for name in self.schema.names}
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name.lower() not in existing_names
        ]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def with_parts(
        self, added: Iterable[Part], removed: Collection[Part], rows_per_partition: int
    ) -> Manifest:
        """Return a copy with updated parts and enough depth for partitions to average at most ``rows_per_partition``."""
        parts = (*(part for part in self.parts if part not in removed), *added)
        max_partition_number = (
            max(sum(part.rows for part in parts) - 1, 0) // rows_per_partition
        )
        return replace(
            self, parts=parts, depth=max(self.depth, max_partition_number.bit_length())
        )


def partitions_for_spans(spans: Iterable[Span], depth: int) -> set[int]:
    """Return the numbers of the partitions at ``depth`` that overlap the given key hash ranges."""
    shift = POSITION_BITS - depth
    return {
        number
        for first, last in spans
        for number in range(first >> shift, (last >> shift) + 1)
    }
