"""The crash-safe staged commit protocol that every job uses to modify stored data.

Spark's overwrite modes delete before they commit and cannot read the data they replace. This
protocol writes new files to a staging directory, records the planned renames in a write-ahead
manifest, and only then applies them. A run that fails before publishing the manifest changes nothing;
one that fails later is rolled forward by the next run. This requires atomic renames and a single writer.

A run deletes only files that it wrote. Any other replaced file is backed up under ``_replaced``,
which is never read. Retention of those backups is left to the storage owner.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillworks.sources.storage import Folder
from tillworks.workspace import unique_name

REPLACED = "_replaced"
_STAGING = "_changes/staging"
_PENDING = "_changes/pending"
_APPLIED = "_changes/applied"
_NOTES = "_changes/notes"

Notes = Mapping[str, Iterable[str]]


@dataclass
class Change:
    """An all-or-nothing set of file changes, populated by the writing job."""

    stage: Folder
    retire: list[str] = field(default_factory=list)
    install: dict[str, str] = field(default_factory=dict)
    notes: Notes = field(default_factory=dict)


class StagedFolder(Folder):
    """A directory that is modified through `change` and tracks the labels of committed changes.

    ``own_prefix`` is unique to this instance. Data files with that name prefix are known to have
    been written by this instance, so it does not need to keep backups when it replaces them.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.own_prefix = unique_name("part")

    @contextmanager
    def change(self, label: str | None = None) -> Iterator[Change]:
        """Yield a ``Change`` and commit it if the block exits without an error.

        Write new data under ``stage``, map each staged path to its destination in ``install``, and list
        the live paths to remove in ``retire``. Metadata in ``notes``, such as lineage, is committed
        with the change and stored by topic.
        """
        if label and self.has_applied(label):
            raise ValueError(f"{self.location} already has the change {label}")
        change_id = unique_name("change")
        staging_dir = f"{_STAGING}/{change_id}"
        backup_dir = f"{REPLACED}/{change_id}"
        change = Change(Folder(self.spark, self.path(staging_dir)))
        yield change
        for topic, entries in change.notes.items():
            change.stage.write_text(f"notes/{topic}", json.dumps(sorted(entries)))
            change.install[f"notes/{topic}"] = f"{_NOTES}/{topic}/{change_id}.json"
        manifest = {
            "retire": {path: f"{backup_dir}/{path}" for path in change.retire},
            "install": {
                f"{staging_dir}/{staged_path}": live_path
                for staged_path, live_path in change.install.items()
            },
        }
        manifest_name = f"{label or change_id}.json"
        self.write_text(f"{staging_dir}/{manifest_name}", json.dumps(manifest))
        self.move_all({f"{staging_dir}/{manifest_name}": f"{_PENDING}/{manifest_name}"})
        self._carry_out(manifest_name, manifest)
        # Both directories were created by this call under a unique name, so no other change uses them.
        self._files.delete(self._hadoop_path(staging_dir), True)
        if change.retire and self._holds_only_own_files(backup_dir):
            self._files.delete(self._hadoop_path(backup_dir), True)

    def recover(self) -> None:
        """Roll forward any pending change from an interrupted run. Writers call this before reading."""
        for manifest_path in self.glob(f"{_PENDING}/*.json"):
            self._carry_out(
                manifest_path.name, json.loads(self.read_text(str(manifest_path)))
            )

    def has_applied(self, label: str) -> bool:
        """Run `recover`, then return whether the change with this label has been committed."""
        self.recover()
        return self.exists(f"{_APPLIED}/{label}.json")

    def notes_on(self, topic: str) -> set[str]:
        """Run `recover`, then return the committed metadata entries for ``topic``."""
        self.recover()
        metadata_paths = self.glob(f"{_NOTES}/{topic}/*.json")
        return {
            entry
            for path in metadata_paths
            for entry in json.loads(self.read_text(str(path)))
        }

    def _holds_only_own_files(self, folder: str) -> bool:
        own_file_count = sum(
            self.count_matches(f"{folder}/{partition}{self.own_prefix}-*")
            for partition in ("", "*/")
        )
        return own_file_count == self.count_files(folder)

    def _carry_out(self, manifest_name: str, manifest: dict) -> None:
        self.move_all(manifest["retire"])
        for staged_path in self.move_all(manifest["install"]):
            # During recovery the target may exist from a completed move. If the source also exists, it is a conflict.
            if self.exists(staged_path):
                raise OSError(
                    f"another writer has made {self.path(manifest['install'][staged_path])}"
                )
        self.move_all({f"{_PENDING}/{manifest_name}": f"{_APPLIED}/{manifest_name}"})
