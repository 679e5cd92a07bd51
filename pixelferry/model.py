"""Data models for the hub and the store, each a small group of related DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pixelferry import schemas

# Label types in the store: image-level labels and bounding boxes.
IMAGE_LABEL = "IMAGE"
OBJECT_LABEL = "OBJECT"

# Composite key that joins labels and issues to images. Each key lists its highest-cardinality
# column first, because Spark computes the sort prefix from the first column only.
IMAGE_KEY = ["image_id", "dataset_id"]
# Unique keys for hub rows and saved files.
ROW_KEY = ["row_id", "dataset_id"]
FILE_KEY = ["filename", "folder"]


@dataclass(frozen=True)
class DatasetSpec:
    """Export options and column mapping for one hub dataset.

    Attributes:
        dataset_id: The dataset's ``author/name``.
        config_name: The dataset configuration to read. Defaults to ``default``.
        image_key: The image column.
        label_key: The class id column. Set it to export class labels.
        bbox_key: The COCO objects column. Set it to export bounding boxes.
        class_names: Class names, indexed by class id. Defaults to those in the dataset's schema.
        bbox_label_names: The object category names.
        num_images: Limit the dataset to its first ``num_images`` rows.
        save_path: The output folder under ``saved_images``. Defaults to the dataset id.
        dataset_name: The upload name. Defaults to the last segment of the folder path.
    """

    dataset_id: str
    config_name: str | None = None
    image_key: str | None = "image"
    label_key: str | None = None
    bbox_key: str | None = None
    class_names: Sequence[str] | None = None
    bbox_label_names: Sequence[str] | None = None
    num_images: int | None = None
    save_path: str | None = None
    dataset_name: str | None = None


@dataclass(frozen=True)
class Hub:
    """A collection of hub datasets that are processed together.

    Attributes:
        rows: Image rows with schema ``schemas.HUB_IMAGES``. ``row_id`` is unique within a dataset
            and defines the row order.
        datasets: One row of arguments per dataset, with schema ``schemas.HUB_DATASETS``.
        ignored: Arguments that are known to be null for all datasets.
    """

    rows: DataFrame
    datasets: DataFrame
    ignored: frozenset[str] = frozenset()

    def where(self, condition: Column) -> Hub:
        """Filter the datasets by a condition on their arguments."""
        return replace(self, datasets=self.datasets.where(condition))

    def only(self, dataset_ids: Sequence[str]) -> Hub:
        """Filter by dataset id, pushing the predicate down to the scan of ``rows``."""
        id_filter = col("dataset_id").isin(list(dataset_ids))
        return replace(
            self,
            rows=self.rows.where(id_filter),
            datasets=self.datasets.where(id_filter),
        )

    def ignoring(self, *arguments: str) -> Hub:
        """Set arguments to null for all datasets, so the work they require can be skipped."""
        null_columns = {
            name: lit(None).cast(schemas.HUB_DATASETS[name].dataType)
            for name in arguments
        }
        return Hub(
            self.rows,
            self.datasets.withColumns(null_columns),
            self.ignored.union(arguments),
        )


@dataclass(frozen=True)
class Store:
    """The store's four tables, read from files, a database or streams."""

    images: DataFrame
    labels: DataFrame
    issues: DataFrame
    issue_types: DataFrame

    def where(self, condition: Column) -> Store:
        """Filter images, labels and issues by a condition on their common columns."""
        images, labels, issues = (
            df.where(condition) for df in (self.images, self.labels, self.issues)
        )
        return Store(images, labels, issues, self.issue_types)

    def dataset(self, dataset_id: str) -> Store:
        """Filter the store to a single dataset."""
        return self.where(col("dataset_id") == dataset_id)

    def with_user_labels(self) -> Store:
        """Exclude model-generated labels and labels with a null source."""
        return replace(self, labels=self.labels.where(col("source") != "model"))

    def keyed_images(self, *columns: str | Column) -> DataFrame:
        """Select the ``IMAGE_KEY`` join key and any additional columns from the images."""
        return self.images.select(col("id").alias("image_id"), "dataset_id", *columns)

    def typed_issues(self) -> DataFrame:
        """Return the issues with their type name as ``issue_type``, dropping unknown types."""
        type_names = self.issue_types.select("id", "name").toDF("type_id", "issue_type")
        return self.issues.join(type_names, "type_id")
