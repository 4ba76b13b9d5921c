"""JSON persistence for fitted models, so other batch and streaming jobs can apply them."""

import dataclasses
import json
from typing import Self

from pyspark.sql import SparkSession

from tabsift.sources import filesystem


class Storable:
    """Adds ``save`` and ``load`` to a dataclass of JSON values and nested persistable models."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        document = {"model": type(self).__name__, "fields": dataclasses.asdict(self)}
        filesystem.write_text(spark, path, json.dumps(document, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        document = json.loads(filesystem.read_text(spark, path))
        if document["model"] != cls.__name__:
            raise ValueError(
                f"{path} holds a {document['model']}, not a {cls.__name__}"
            )
        return _deserialize(cls, document["fields"])


def _deserialize(target_type: type, value: object):
    if not dataclasses.is_dataclass(target_type):
        return value
    return target_type(
        **{
            f.name: _deserialize(f.type, value[f.name])
            for f in dataclasses.fields(target_type)
        }
    )
