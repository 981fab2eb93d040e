"""Exact duplicates through a persistent index of text digests.

The index is a table bucketed and sorted by digest, with the document that stays for
each text. New documents are anti-joined to it by sort-merge, which reads the index
by its buckets without a shuffle, and only digests it lacks are appended. Everything
here is DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.staging import documents, stored
from metafold.session import new_run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, in UTF-8; null counts as empty."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.unhex(F.sha2(plain.cast("binary"), 256))


class DigestIndex:
    """A digest table at ``path``. Opening an existing folder continues its index.

    The number of buckets is kept beside the table, and an existing index keeps its own,
    whatever ``buckets`` says.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        buckets = self._kept_number(f"{path.rstrip('/')}-buckets", buckets)
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def _kept_number(self, path: str, buckets: int) -> int:
        try:
            return self.spark.read.schema("buckets int").parquet(path).first().buckets
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(path)
        return buckets

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests (doc_id, digest) that the index lacks.

        Of new documents with equal texts the largest doc_id stays; a document that the
        index already has stays whatever comes later. Adding rows again changes nothing,
        so a load that failed half-way can simply be run again.
        """
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        missing = new.hint("merge").join(self.entries(), "digest", "left_anti")
        missing = missing.repartition(self.buckets, "digest").sortWithinPartitions("digest")
        missing.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def resolve(self, digests: DataFrame) -> DataFrame:
        """doc_id, digest and keep_id (the document that stays) of indexed documents."""
        return digests.select("doc_id", "digest").join(self.entries(), "digest")


def exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document.

    The documents enter the index in two loads, larger ids first, so that the largest
    id stays and the second load is deduplicated against the first. group_size counts
    the rows of ``docs`` with that text. Other columns are left out.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is not None:
        middle = (low + high) // 2
        index.add(digests.where(F.col("doc_id") > middle))
        index.add(digests.where(F.col("doc_id") <= middle))
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    kept = index.entries().join(sizes, "digest")
    return digests.join(kept, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies and which one of each group stays."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, f"{new_run_folder(spark, 'digest-index')}/entries", buckets)
    return exact_duplicates(documents(spark, root), index)
