"""Maintenance commands for stored outputs: ``python -m joblens.maintenance COMMAND PATH``.

``PATH`` is a job's output path: ``DIR/NAME.parquet``, ``DIR/NAME.csv`` or ``DIR/NAME.commits``.
"""

from __future__ import annotations

import argparse
import inspect
import posixpath
import sys
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import SparkSession

from joblens import files
from joblens.session import build_session
from joblens.sources import publishing
from joblens.sources.manifest import PARTITION, Manifest
from joblens.sources.tables import UPSERT_TABLE_SUFFIX, upsert_table
from joblens.sources.versions import Version, VersionedFolder


def locate(spark: SparkSession, path: str) -> list[str]:
    """List the folders that make up the output now, for a tool that does not follow pointers."""
    if path.endswith(UPSERT_TABLE_SUFFIX):
        manifest = Manifest.from_json(_versions(spark, path).latest().content)
        if any(part.is_change for part in manifest.parts):
            raise ValueError(
                f"The files of {path} hold superseded rows too; compact it first"
            )
        return [files.join(path, part.commit, part.folder) for part in manifest.parts]
    if current_paths := publishing.current_paths(spark, path):
        return current_paths
    raise FileNotFoundError(f"There is no output at {path}")


def history(spark: SparkSession, path: str) -> list[str]:
    """List the versions of the output, the newest first."""

    def format_stats(version: Version) -> str:
        if not path.endswith(UPSERT_TABLE_SUFFIX):
            return f"folders={version.content['with_original'] + len(version.content['folders'])}"
        manifest = Manifest.from_json(version.content)
        base_rows, changed_rows = (
            sum(part.rows for part in manifest.parts if part.is_change == is_change)
            for is_change in (False, True)
        )
        return f"partitions={len(manifest.partitions())} base_rows={base_rows} changed_rows={changed_rows}"

    return [
        f"{version.number} {version.content['written_at']} {format_stats(version)}"
        for version in _versions(spark, path).history()
    ]


def restore(spark: SparkSession, path: str, version: int) -> list[str]:
    """Make an earlier version current again. A stream that writes the output does not go back with it."""
    _versions(spark, path).restore(version)
    return history(spark, path)[:1]


def compact(spark: SparkSession, path: str) -> list[str]:
    """Merge the changes of an upserted table into its bases. Partitions without any keep their files."""
    if not path.endswith(UPSERT_TABLE_SUFFIX):
        raise ValueError(
            f"Only an upserted table, NAME{UPSERT_TABLE_SUFFIX}, can be compacted"
        )
    folder, name = posixpath.split(path.removesuffix(UPSERT_TABLE_SUFFIX))
    upsert_table(spark, folder or ".", name).compact()
    return history(spark, path)[:1]


def unused(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """List the folders that neither the latest versions nor a running job need. Nothing is deleted."""
    if keep < 1:
        raise ValueError("The current version is always kept")
    versions = _versions(spark, path)
    retained = list(islice(versions.history(), keep))
    candidates = versions.data_up_to(retained[0])
    if not path.endswith(UPSERT_TABLE_SUFFIX):
        referenced = {
            folder for version in retained for folder in version.content["folders"]
        }
        return [
            files.join(versions.path, name)
            for name in candidates
            if name not in referenced
        ]

    referenced = {
        (part.commit, part.folder)
        for version in retained
        for part in Manifest.from_json(version.content).parts
    }
    commits = {commit for commit, _ in referenced}
    unused_commits = [
        files.join(path, name) for name in candidates if name not in commits
    ]
    entries = (
        (commit, name)
        for commit in commits
        for name in files.list_directory(spark, files.join(path, commit))
    )
    unused_parts = [
        files.join(path, *part)
        for part in entries
        if part[1].startswith(PARTITION) and part not in referenced
    ]
    return sorted(unused_commits + unused_parts)


def _versions(spark: SparkSession, path: str) -> VersionedFolder:
    versions = (
        VersionedFolder(spark, path)
        if path.endswith(UPSERT_TABLE_SUFFIX)
        else publishing.get_versioned_folder(spark, path)
    )
    if versions.latest() is None:
        raise FileNotFoundError(f"No job has written {path}")
    return versions


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="joblens.maintenance", description="Look after stored outputs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for action in (locate, history, restore, compact, unused):
        commands[action] = command = subparsers.add_parser(
            action.__name__, help=inspect.getdoc(action)
        )
        command.add_argument(
            "path",
            type=lambda path: path.rstrip("/"),
            help="DIR/NAME.parquet, .csv or .commits",
        )
        command.set_defaults(action=action)
    commands[restore].add_argument(
        "version", type=int, help="a number from the history"
    )
    commands[unused].add_argument(
        "--keep", type=int, default=1, metavar="N", help="versions to keep (default: 1)"
    )

    args = vars(parser.parse_args(argv))
    try:
        lines = args.pop("action")(build_session(), **args)
    except (FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    sys.stdout.writelines(f"{line}\n" for line in lines)
    return 0


if __name__ == "__main__":
    sys.exit(main())
