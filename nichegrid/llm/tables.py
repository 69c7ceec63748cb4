"""Corpus table readers and DataFrame helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.session import new_scratch_path

# Spark's minimum file split size. A table with fewer bytes than this per core would leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet``."""
    return spark.read.parquet(
        storage.require_path(spark, f"{folder}/{name}.parquet", f"table {name}")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table. Text processing is CPU-heavy, so small tables are repartitioned over all cores."""
    docs = read_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.get_total_size(spark, f"{folder}/documents.parquet")
        < n_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(n_cores) if is_small else docs


def stored(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch space. Unlike a checkpoint, this supports column pruning.

    The files last until the enclosing ``scratch_scope`` exits or, outside a scope, until they are explicitly expired.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to ``rows`` as top-level columns, replacing any columns with the same names.

    The struct is expanded by a generator, which the optimizer cannot inline into later filters and projections, so it
    is evaluated once per row.
    """
    field_names = rows.select(struct_col).schema[0].dataType.names
    return rows.drop(*field_names).select("*", F.inline(F.array(struct_col)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bounded_sample(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``, so the result does not depend on partitioning.

    The rows are counted and pre-filtered, so the final task receives about ``2 * max_rows`` rows in total rather than
    ``max_rows`` from every partition.
    """
    sample_key = uniform("sample", *keys)
    return (
        rows.filter(sample_key * rows.count() < 2 * max_rows + 100)
        .orderBy(sample_key, *keys)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for a sample of at most ``max_rows`` labelled ids.

    Labels other than 0 and 1, and ids with conflicting labels, are dropped. The sample is drawn from the labels so
    that it can be broadcast, which avoids shuffling the text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label) = 1, NULL) AS label"))
        .filter("label IS NOT NULL")
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(valid_labels, ["doc_id"], max_rows)), "doc_id"
    )


def uniform(seed: str, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in (0, 1). It is deterministic, so task retries give the same value."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        2**52
    )
