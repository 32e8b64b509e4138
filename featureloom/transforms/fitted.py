"""Persistence for fitted transforms."""

from dataclasses import fields
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from featureloom.sources.files import Location


class Fitted:
    """Base class for dataclasses that hold a transform's fitted parameters.

    Plain fields are saved as JSON. DataFrame fields, which may be of any size, are saved as Parquet.
    """

    def save(self, location: Location) -> Self:
        """Publish the transform as the next version at ``location`` and return the saved copy."""
        return self.read(location.publish_version(self.write))

    @classmethod
    def load(cls, location: Location) -> Self:
        """Load the latest version saved at ``location``."""
        return cls.read(location.current_version())

    def write(self, directory: Location) -> None:
        """Write the fitted parameters to a new directory."""
        params, table_schemas = {}, {}
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet((directory / field.name).path)
                table_schemas[field.name] = value.schema.jsonValue()
            else:
                params[field.name] = value
        metadata = {
            "kind": type(self).__name__,
            "values": params,
            "tables": table_schemas,
        }
        (directory / "fit.json").write_json(metadata)

    @classmethod
    def read(cls, directory: Location) -> Self:
        """Read a fitted transform from a directory created by ``write``."""
        metadata = (directory / "fit.json").read_json()
        if metadata["kind"] != cls.__name__:
            raise TypeError(
                f"{directory.path} holds a {metadata['kind']}, not a {cls.__name__}"
            )
        tables = {
            name: directory.spark.read.load(
                (directory / name).path, "parquet", StructType.fromJson(schema)
            )
            for name, schema in metadata["tables"].items()
        }
        return cls(**metadata["values"], **tables)
