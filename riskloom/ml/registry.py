"""Versioned storage of trained models."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from riskloom.files import Files


class ModelNotFound(LookupError):
    """Raised when the requested model or version has not been trained and published."""


@dataclass(frozen=True)
class ModelVersion:
    """A directory of model artifacts, with the `metrics` recorded during training."""

    files: Files
    version: str
    path: str
    metrics: dict = field(default_factory=dict)

    def write_json(self, artifact: str, value: dict) -> None:
        self.files.create_text(
            f"{self.path}/{artifact}.json", json.dumps(value, default=str)
        )

    def read_json(self, artifact: str) -> dict:
        return json.loads(self.files.read_text(f"{self.path}/{artifact}.json"))


class ModelRegistry:
    """Stores models as `<name>/v000001`, `<name>/v000002`, etc. Metrics are written last and publish the version."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.files = Files(spark)

    @contextmanager
    def new_version(self, name: str) -> Iterator[ModelVersion]:
        """Yield an empty version to save artifacts into, and publish it if the block succeeds."""
        number = (
            max((int(version[1:]) for version in self._folders(name)), default=0) + 1
        )
        draft = ModelVersion(
            self.files, f"v{number:06d}", f"{self.path}/{name}/v{number:06d}"
        )
        yield draft
        draft.write_json("metrics", draft.metrics)

    def versions(self, name: str) -> list[str]:
        """List the published versions of a model, oldest first."""
        return [
            v
            for v in self._folders(name)
            if self.files.exists(f"{self.path}/{name}/{v}/metrics.json")
        ]

    def load(self, name: str, version: str | None = None) -> ModelVersion:
        """Load the given version of a model, defaulting to the latest."""
        matching = [
            published
            for published in self.versions(name)
            if version in (None, published)
        ]
        if not matching:
            raise ModelNotFound(
                f"{self.path} has no {version or 'version'} of {name}; train it first"
            )
        model_version = ModelVersion(
            self.files, matching[-1], f"{self.path}/{name}/{matching[-1]}"
        )
        model_version.metrics.update(model_version.read_json("metrics"))
        return model_version

    def _folders(self, name: str) -> list[str]:
        return [
            child
            for child in self.files.children(f"{self.path}/{name}")
            if child[1:].isdigit()
        ]
