"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagwood.session import get_parallelism, temporary_settings
from lagwood.workspace import create_scratch_folder, scratch_scope, materialize

_STEP_SETTINGS = {
    # Every step materializes its output, so its shuffle files are not needed for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held off-heap, and tasks process them in small chunks.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
MAX_BROADCAST_ROWS = 500_000


def pack_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions with temporary columns."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_row(rows: DataFrame, **added: Column) -> DataFrame:
    """Undo :func:`pack_row` and add result columns, replacing any with the same name."""
    names = rows.schema["row"].dataType.names
    row_columns = [
        added.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return rows.select(*row_columns, *_alias_columns(added))


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    rows = pack_row(rows, record=record)
    names = rows.schema["record"].dataType.names
    return unpack_row(rows, **{name: F.col("record")[name] for name in names})


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def run_with_staging(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, materialize its result and delete the intermediate staging data."""
    output_dir = create_scratch_folder(spark)
    with scratch_scope(spark), temporary_settings(spark, _STEP_SETTINGS):
        return materialize(build(), output_dir)


def stage_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if it fits ``MAX_BROADCAST_ROWS``.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    staged_df = materialize(lookup_df)
    return (
        F.broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def with_offset(
    rows: DataFrame, group_col: str, size: Column, order: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the exclusive running total of ``size`` per non-null ``group_col`` value.

    The first ``order`` column must be a 64-bit hash. Its leading bits split each group into even
    slices that are summed independently. This distributes a group of any size across the cluster,
    and the result does not depend on the number of slices.
    """
    slice_bits = (4 * get_parallelism(rows.sparkSession)).bit_length()
    rows = rows.withColumn("slice", F.shiftright(order[0], 64 - slice_bits))
    slice_totals = rows.groupBy(group_col, "slice").agg(F.sum(size).alias("total"))
    base = F.sum("total").over(Window.partitionBy(group_col).orderBy("slice")) - F.col(
        "total"
    )
    slice_offsets = slice_totals.select(group_col, "slice", base.alias("base"))
    running_window = Window.partitionBy(group_col, "slice").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn("offset", F.sum(size).over(running_window) - size)
        .join(slice_offsets, [group_col, "slice"])
        .withColumn("offset", F.col("offset") + F.col("base"))
        .drop("slice", "base")
    )


def uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic uniform value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
