"""Atomically publish a run's outputs as an edition: a versioned snapshot of exactly one run.

    <location>/<output>/edition=0000000007-<random>/   data files for one output of the seventh run
    <location>/manifests/0000000007-<random>.json      that run's output paths, formats and schemas

Each run writes to its own directories and commits by writing its manifest last. The last manifest
by name is the current one, so a failed run is invisible to readers and needs no cleanup. Files are
never overwritten or deleted, which protects long-running readers and suits object stores.
Concurrent writers to the same location are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from curvewright.sources.exports import FORMATS
from curvewright.sources.folders import (
    list_file_names,
    read_folders,
    read_text,
    write_text,
)


@dataclass(frozen=True)
class VersionedStore:
    """Manages the editions stored under one ``location``."""

    spark: SparkSession
    location: str

    def names(self) -> list[str]:
        """Return the names of the published editions, oldest first."""
        manifests = list_file_names(self.spark, f"{self.location}/manifests")
        return [
            name.removesuffix(".json") for name in manifests if name.endswith(".json")
        ]

    def edition(self, name: str) -> "Edition":
        """Load a published edition by name."""
        return Edition(
            self, name, **json.loads(read_text(self.spark, self.manifest_path(name)))
        )

    def current(self) -> "Edition":
        """Load the latest published edition.

        Raises:
            FileNotFoundError: If nothing has been published yet.
        """
        names = self.names()
        if not names:
            raise FileNotFoundError(f"Nothing has been published at {self.location}.")
        return self.edition(names[-1])

    def numbered(self, number: int) -> "Edition":
        """Load a published edition by its 1-based version number.

        Raises:
            FileNotFoundError: If that version does not exist.
        """
        for name in self.names():
            if _parse_version_number(name) == number:
                return self.edition(name)
        raise FileNotFoundError(f"{self.location} has no edition number {number}.")

    def settled_folders(self, output_name: str) -> list[str]:
        """List an output's published and abandoned directories, excluding pending drafts."""
        entries = list_file_names(self.spark, f"{self.location}/{output_name}")
        names = [
            e.removeprefix("edition=") for e in entries if e.startswith("edition=")
        ]
        next_version = self.next_number()
        return [
            self.folder(output_name, name)
            for name in names
            if _parse_version_number(name) < next_version
        ]

    def draft(self, **facts: object) -> "Draft":
        """Start the next edition, with a random suffix to avoid colliding with abandoned drafts."""
        return Draft(self, f"{self.next_number():010d}-{uuid.uuid4().hex[:12]}", facts)

    def read_all(self, output_name: str, schema: str) -> DataFrame:
        """Read an append-only Parquet output across all currently published editions."""
        paths = [self.folder(output_name, name) for name in self.names()]
        return self.read_folders(output_name, paths, schema)

    def read_folders(
        self, output_name: str, paths: Sequence[str], schema: str
    ) -> DataFrame:
        """Read the given directories or partitions of a Parquet output, from any editions."""
        return read_folders(
            self.spark, paths, schema, root=f"{self.location}/{output_name}"
        )

    def next_number(self) -> int:
        """Return the next version number, or 1 if nothing has been published."""
        return 1 + max(map(_parse_version_number, self.names()), default=0)

    def folder(self, output_name: str, edition: str) -> str:
        """Return an output's data directory for the given edition."""
        return f"{self.location}/{output_name}/edition={edition}"

    def manifest_path(self, edition: str) -> str:
        """Return the path of the manifest whose existence marks an edition as published."""
        return f"{self.location}/manifests/{edition}.json"


@dataclass(frozen=True)
class Edition:
    """A snapshot of one run's outputs, unaffected by later runs.

    Attributes:
        facts: Run metadata, as JSON values.
        outputs: Maps each output name to its folder, format, options, schema and observed metrics.
    """

    publication: VersionedStore
    name: str
    facts: dict
    outputs: dict = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The edition's 1-based version number."""
        return _parse_version_number(self.name)

    def folder(self, output_name: str) -> str:
        """Return an output's data directory."""
        return self.publication.folder(output_name, self.name)

    def read(self, output_name: str) -> DataFrame:
        """Read an output using the schema it was written with."""
        entry = self.outputs[output_name]
        spark = self.publication.spark
        schema = StructType.fromJson(entry["schema"])
        return FORMATS[entry["format"]].read(
            spark, self.folder(output_name), schema, **entry["options"]
        )


class Draft(Edition):
    """An uncommitted edition that is not yet visible to readers."""

    def write(
        self,
        output_name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        metrics: Sequence[Column] = (),
        **options: object,
    ) -> None:
        """Write an output in one of the ``FORMATS``. Thread-safe for distinct outputs.

        ``metrics`` are named aggregate expressions with numeric or string results. Spark collects
        them during the write, without an extra scan, and they are stored in the manifest.
        """
        observation = Observation()
        output_dir = self.folder(output_name)
        observed = rows.observe(observation, *metrics) if metrics else rows
        schema = FORMATS[file_format].write(observed, output_dir, **options)
        self.outputs[output_name] = {
            "folder": output_dir.removeprefix(f"{self.publication.location}/"),
            "format": file_format,
            "options": options,
            "metrics": observation.get if metrics else {},
            "schema": schema.toNullable().jsonValue(),
        }

    def publish(self) -> Edition:
        """Atomically publish all outputs by writing the manifest.

        Raises:
            RuntimeError: If another run has published since this draft was created.
        """
        store = self.publication
        if store.next_number() != self.number:
            raise RuntimeError(
                f"Another run has published at {store.location} meanwhile."
            )
        manifest = json.dumps({"facts": self.facts, "outputs": self.outputs}, indent=1)
        write_text(store.spark, store.manifest_path(self.name), manifest)
        return Edition(store, self.name, self.facts, self.outputs)


def publish_single_output(
    rows: DataFrame, location: str, output_name: str, file_format: str
) -> DataFrame:
    """Publish an edition with a single output and read that output back."""
    draft = VersionedStore(rows.sparkSession, location).draft()
    draft.write(output_name, rows, file_format)
    return draft.publish().read(output_name)


def _parse_version_number(edition: str) -> int:
    return int(edition.partition("-")[0])
