"""Versioned outputs with atomic commits.

Every write goes to a new numbered directory, such as `prepared/v000002-1f3a9c0e`, and is committed by adding a
`_COMPLETE` marker. Readers use the latest committed version. An interrupted job therefore leaves the last successful
output readable, and no job needs to delete anything.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import files

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_PATTERN = "v" + "[0-9]" * 6 + "*-" + "[0-9a-f]" * 8


def _parse_version_number(path: str) -> int:
    return int(path.rpartition("/v")[2].partition("-")[0])


@dataclass(frozen=True)
class VersionedOutput:
    """Manages the versions of one output. Assumes a single writer at a time."""

    spark: SparkSession
    root: str

    def started(self) -> list[str]:
        """List all version directories, including uncommitted ones."""
        return files.find(self.spark, self.root, _VERSION_PATTERN)

    def complete(self) -> dict[int, str]:
        """Return the committed version directories keyed by version number, oldest first."""
        markers = files.find(
            self.spark, self.root, f"{_VERSION_PATTERN}/{_COMPLETION_MARKER}"
        )
        version_dirs = [
            marker.removesuffix(f"/{_COMPLETION_MARKER}") for marker in markers
        ]
        return {
            _parse_version_number(path): path
            for path in sorted(version_dirs, key=_parse_version_number)
        }

    def newest_first(self, min_version: int = 0) -> Iterator[tuple[int, str]]:
        """Yield committed (version, directory) pairs from the latest down to `min_version`, checking markers lazily."""
        for path in sorted(self.started(), key=_parse_version_number, reverse=True):
            if _parse_version_number(path) >= min_version and files.exists(
                self.spark, f"{path}/{_COMPLETION_MARKER}"
            ):
                yield _parse_version_number(path), path

    def has(self, version: int) -> bool:
        """Return whether `version` is committed."""
        return bool(
            files.find(self.spark, self.root, f"v{version:06d}-*/{_COMPLETION_MARKER}")
        )

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        for _, version_dir in self.newest_first():
            return version_dir
        raise FileNotFoundError(f"no complete output at {self.root}")

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        return next((version + 1 for version, _ in self.newest_first()), 0)

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block exits without an error."""
        version = self.next_number() if version is None else version
        version_dir = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        yield version_dir
        files.write_text(self.spark, f"{version_dir}/{_COMPLETION_MARKER}", "")


@dataclass(frozen=True)
class FlatDirectoryOutput:
    """An output for external tools that publishes only the latest version's files directly under `path`.

    Versions are staged under `_versions`, which Spark and Hadoop readers skip. After a commit, the previously
    published files are moved back to their version directory, and the new files are moved into `path`, prefixed with
    their version name. Other files in `path` are left unchanged.
    """

    spark: SparkSession
    path: str

    @property
    def versions(self) -> VersionedOutput:
        """The underlying output that holds staged and superseded versions."""
        return VersionedOutput(self.spark, f"{self.path}/_versions")

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield a new staging directory for Spark, and publish its files if the block exits without an error."""
        with self.versions.writing() as staging_dir:
            yield staging_dir
        for published_file in files.find(
            self.spark, self.path, f"{_VERSION_PATTERN}.part-*"
        ):
            version_name, _, filename = basename(published_file).partition(".")
            if files.exists(self.spark, f"{self.versions.root}/{version_name}"):
                files.move(
                    self.spark,
                    published_file,
                    f"{self.versions.root}/{version_name}/{filename}",
                )
        for part_file in files.find(self.spark, staging_dir, "part-*"):
            files.move(
                self.spark,
                part_file,
                f"{self.path}/{basename(staging_dir)}.{basename(part_file)}",
            )

    def patterns(self) -> list[str]:
        """Return glob patterns covering all files of the latest version, even if publishing was interrupted.

        If an external tool wrote `path`, return `[path]`.
        """
        if not files.exists(self.spark, self.versions.root):
            return [resolve_current_path(self.spark, self.path)]
        version_dir = self.versions.latest()
        candidates = (self.path, f"{basename(version_dir)}.part-*"), (
            version_dir,
            "part-*",
        )
        return [
            f"{files.escape_glob(root)}/{glob}"
            for root, glob in candidates
            if files.find(self.spark, root, glob)
        ]

    def size_in_bytes(self) -> int:
        """Return the output size, excluding superseded versions."""
        versions_root = self.versions.root
        superseded_bytes = (
            files.size_in_bytes(self.spark, versions_root)
            if files.exists(self.spark, versions_root)
            else 0
        )
        return files.size_in_bytes(self.spark, self.path) - superseded_bytes


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to its latest committed version, or return it unchanged if an external tool wrote it."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"nothing at {path}")
    versions = VersionedOutput(spark, path)
    return versions.latest() if versions.started() else path


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new version of the Parquet table at `path`, and read it back."""
    with VersionedOutput(rows.sparkSession, path).writing() as version_dir:
        rows.write.parquet(version_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(version_dir)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the Parquet table at `path`."""
    return spark.read.parquet(resolve_current_path(spark, path))
