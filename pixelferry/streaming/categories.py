"""Update category names incrementally, since new rows can change a dataset's index base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from pixelferry.functions import labels
from pixelferry.operators.categories import category_counts, category_stats
from pixelferry.schemas import LONG, STRING, make_struct
from pixelferry.session import scratch_folder
from pixelferry.sinks.kept_tables import KeptTables, Table
from pixelferry.sinks.tables import save_table
from pixelferry.streaming.arrivals import for_each_batch

CATEGORIES = Table(
    "categories",
    make_struct(
        dataset_id=STRING,
        category=LONG,
        n_objects=LONG,
        index_base=STRING,
        category_name=STRING,
    ),
    key=("dataset_id",),
)


def track_categories(
    rows: DataFrame,
    datasets: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``CATEGORIES``: each category's count and name, using its dataset's index base.

    A single new category can change the index base and therefore every name, so each micro-batch
    rewrites all rows of the affected datasets. Running counts are stored in the table itself.
    """
    label_names = datasets.select("dataset_id", "bbox_label_names")
    aligned_names = labels.align_names_to_index_base(
        col("bbox_label_names"), col("index_base")
    )
    category_name = labels.category_name(aligned_names, col("category"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tables = KeptTables(spark, output, CATEGORIES)
        if tables.output.has_batch(batch_id):
            return
        with scratch_folder(spark, "categories") as scratch, tables.update(
            batch_id
        ) as folder:
            batch_counts = save_table(category_counts(batch_df), f"{scratch}/added")
            existing_counts = tables.read(CATEGORIES, near=batch_counts).join(
                batch_counts, "dataset_id", "semi"
            )
            total_counts = (
                batch_counts.unionByName(existing_counts.select(batch_counts.columns))
                .groupBy("dataset_id", "category")
                .agg(F.sum("n_objects").alias("n_objects"))
            )
            index_bases = category_stats(total_counts).join(
                label_names, "dataset_id", "left"
            )
            updates = total_counts.join(index_bases, "dataset_id").withColumn(
                "category_name", category_name
            )
            CATEGORIES.put(updates, folder)

    categories = rows.select("dataset_id", struct("objects.category").alias("objects"))
    return for_each_batch(categories, output, trigger_interval, process_batch)
