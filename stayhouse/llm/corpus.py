"""Helpers for reading and materializing corpus tables, and for filtering by id without shuffling all the text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup, flag_candidate_keys
from stayhouse.session import configured
from stayhouse.storage.paths import temporary_folder
from stayhouse.storage.scratch import materialize, new_scratch_path, scratch_scope

NULL_ID_SENTINEL = 2**63 - 1

# Tasks process 1 MB of text at a time, so larger Arrow batches from the JVM would only waste memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_STEP_CONF = {
    **SMALL_BATCH_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with configured(rows.sparkSession, _STEP_CONF):
        return materialize(rows, label)


def store_and_drop_intermediates(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete any intermediate results it stored."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark), configured(spark, _STEP_CONF):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.load(path, "parquet", result_df.schema)


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block. Results stored inside the block are kept."""
    spark = rows.sparkSession
    with temporary_folder(spark, new_scratch_path(spark, label)) as temp_dir:
        with configured(spark, _STEP_CONF):
            rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.load(f"{temp_dir}/rows", "parquet", rows.schema)


def _flag_candidate_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Wrap each row in a `doc` struct to avoid column name collisions, and set `listed` if its id may be in `ids`."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    wrapped = docs.select(doc_id, F.struct("*").alias("doc"))
    return flag_candidate_keys(
        wrapped, ids.select(doc_id), ["doc_id"]
    ).withColumnRenamed("_listed", "listed")


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter during the scan to documents whose `doc_id` is in `ids`. The result may include false positives."""
    return _flag_candidate_ids(docs, ids).filter("listed").select("doc.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, using null-safe equality.

    The prefilter's few false positives are identified from the ids alone, to avoid shuffling the
    text of the other documents.
    """
    false_positives = join_lookup(
        prefilter_by_ids(docs.select("doc_id"), ids),
        ids.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    return exclude_by_ids(
        prefilter_by_ids(docs, ids), store(false_positives, "intruders")
    )


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`, using null-safe equality."""
    flagged = _flag_candidate_ids(docs, ids)
    false_positives = join_lookup(
        flagged.filter("listed"), ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    return flagged.filter("NOT listed").unionByName(false_positives).select("doc.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, including null ids, keeping the row with the lexicographically greatest text."""
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = store(duplicate_ids, "repeated-ids")
    flagged = _flag_candidate_ids(docs, duplicate_ids)
    max_doc = F.max_by("doc", F.struct("doc.text", F.to_json("doc"))).alias("doc")
    deduplicated = flagged.filter("listed").groupBy("doc_id").agg(max_doc)
    return (
        flagged.filter("NOT listed")
        .select("doc.*")
        .unionByName(deduplicated.select("doc.*"))
    )


def normalize_documents(docs: DataFrame, *metadata_cols: str) -> DataFrame:
    """Return one row per document with a non-null `doc_id` and `text`, plus `metadata_cols`.

    Null text becomes an empty string. A null id becomes `NULL_ID_SENTINEL`, which sorts after all
    other ids; use `restore_null_id` to convert it back.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
        "doc_id"
    )
    return deduplicate_by_id(docs.select(doc_id, text_or_empty(), *metadata_cols))


def restore_null_id(col_name: str = "doc_id") -> Column:
    return F.when(F.col(col_name) != NULL_ID_SENTINEL, F.col(col_name)).alias(col_name)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")
