"""Model registry that stores each version under ``<root>/<name>/<version>`` with its metrics, settings and lineage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from emberline import storage
from emberline.ml.model import ScoringModel, load_model
from emberline.session import new_shared_path


def generate_timestamp_version() -> str:
    """Return a new version string, based on the current UTC time, that sorts chronologically."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%d-%H%M%S-%f")


@dataclass(frozen=True)
class ModelRegistry:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> ModelRegistry:
        """Open the registry at ``root``. An empty ``root`` gives a new one in the shared directory, for trial runs."""
        return cls(spark, root or new_shared_path(spark, "models"))

    def folder(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def register(
        self,
        name: str,
        version: str,
        model: ScoringModel,
        *,
        metrics: Mapping[str, Any] | None = None,
        settings: Mapping[str, Any] | None = None,
        dataset: str | None = None,
    ) -> None:
        """Register a version, raising if it already exists. The first version is the default until another is set."""
        if version in self.versions(name):
            raise FileExistsError(f"{name} has a version {version} already")
        model.save(self.folder(name, version))
        record = {
            "metrics": dict(metrics or {}),
            "settings": dict(settings or {}),
            "dataset": dataset,
        }
        storage.write_json(self._record_path(name, version), record)
        if not storage.exists(self._default_path(name)):
            self.set_default(name, version)

    def versions(self, name: str) -> list[str]:
        entries = [
            entry
            for entry in storage.list_names(f"{self.root}/{name}")
            if entry != "default.json"
        ]
        return [
            entry for entry in entries if storage.exists(self._record_path(name, entry))
        ]

    def default_version(self, name: str) -> str:
        return storage.read_json(self._default_path(name))

    def set_default(self, name: str, version: str) -> None:
        if version not in self.versions(name):
            raise KeyError(f"{name} has no version {version}")
        storage.write_json(self._default_path(name), version)

    def load(self, name: str, version: str | None = None) -> ScoringModel:
        return load_model(
            self.spark, self.folder(name, version or self.default_version(name))
        )

    def record(self, name: str, version: str | None = None) -> dict[str, Any]:
        """Return a version's metadata: its ``metrics``, ``settings`` and training ``dataset``."""
        return storage.read_json(
            self._record_path(name, version or self.default_version(name))
        )

    def add_metrics(self, name: str, version: str, metrics: Mapping[str, Any]) -> None:
        record = self.record(name, version)
        record["metrics"].update(metrics)
        storage.write_json(self._record_path(name, version), record)

    def _record_path(self, name: str, version: str) -> str:
        return f"{self.folder(name, version)}/record.json"

    def _default_path(self, name: str) -> str:
        return f"{self.root}/{name}/default.json"
