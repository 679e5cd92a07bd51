"""Validate bundles before they are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from pixelferry.functions.images import ImageCodec
from pixelferry.functions.names import has_image_suffix
from pixelferry.sources import archives as tars


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report whether each archive, its images and its annotations are readable and consistent.

    Each archive is read once. Only per-filename counts are shuffled, never member contents.
    """
    member_name = col("member_name")
    is_image = col("is_last") & has_image_suffix(member_name)
    is_unreadable = ImageCodec(archives.sparkSession).describe(col("content")).isNull()
    members = tars.read_archive_members(archives).select(
        "archive_path",
        tars.is_broken_archive().alias("broken"),
        when(is_image, member_name).alias("image"),
        when(is_image, is_unreadable).alias("unreadable"),
        tars.annotation_kind().alias("kind"),
        "content",
    )
    count_conditions = {
        "n_images": col("image").isNotNull(),
        "n_unreadable": col("unreadable"),
        "n_bad_tables": col("table_problem").isNotNull(),
        "n_image_annotations": tars.is_annotation() & (col("kind") == "image"),
        "n_object_annotations": tars.is_annotation() & (col("kind") == "object"),
    }
    counts_by_filename = (
        tars.with_annotation_rows(members)
        .groupBy("archive_path", "broken", coalesce("image", "filename").alias("name"))
        .agg(
            *(
                count_if(condition).alias(metric)
                for metric, condition in count_conditions.items()
            )
        )
    )
    has_image = col("n_images") > 0
    has_annotations = col("n_image_annotations") + col("n_object_annotations") > 0
    archive_metrics = {
        **{metric: F.sum(metric) for metric in count_conditions},
        "n_missing": count_if(col("name").isNotNull() & ~has_image),
        "n_unannotated": count_if(has_image & ~has_annotations),
    }
    return counts_by_filename.groupBy("archive_path", "broken").agg(
        *(
            when(~col("broken"), count).alias(metric)
            for metric, count in archive_metrics.items()
        )
    )
