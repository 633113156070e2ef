"""Exactly-once running aggregates over a stream with late and repeated rows.

A run over what has arrived keeps each micro-batch (``foreachBatch``) as it came,
tagged with its batch id. All rows received since the last result are then
counted together, so the work grows with the rows and not with the number of
batches. A stream without an end counts each micro-batch at once. Counting

1. reduces the rows to facts, one per id, each with the group key its
   aggregate belongs to (a day or a month); copies of a row share that key;
2. keeps the facts whose (key, id) is not yet in the fact store of earlier
   batches, reading only the store partitions of the keys that the rows touch
   (dynamic partition pruning on the key);
3. appends them to the fact store, partitioned by key and batch;
4. recomputes the aggregate of every touched key from the store and
   appends it, tagged with the batch id.

The store and the results are append-only. A batch replayed after a stop
re-appends the same rows, facts and aggregates, which readers collapse
(facts by (key, id), results by the latest batch per group), so a restart
neither loses nor double-counts rows, and late rows update their own group.
Spark's checkpoint of the streaming query records which batches committed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workplan_analytics.session import stored

BATCH = "lote"


class IncrementalAggregate:
    """Paths and functions of one incremental aggregate.

    facts(batch_df) -> DataFrame with ``key_cols`` + ``id`` + value columns.
    aggregate(facts_df) -> DataFrame with ``group_cols`` + result columns.
    """

    def __init__(self, spark: SparkSession, root: str, fact_schema: T.StructType, key_cols: list[str],
                 group_cols: list[str], facts: Callable[[DataFrame], DataFrame],
                 aggregate: Callable[[DataFrame], DataFrame]) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_schema = T.StructType(list(fact_schema.fields) + [T.StructField(BATCH, T.LongType())])
        self.key_cols = key_cols
        self.group_cols = group_cols
        self.facts = facts
        self.aggregate = aggregate

    @property
    def store_path(self) -> str:
        return posixpath.join(self.root, "fatos")

    @property
    def received_path(self) -> str:
        return posixpath.join(self.root, "recebidos")

    @property
    def result_path(self) -> str:
        return posixpath.join(self.root, "resultado")

    @property
    def checkpoint_path(self) -> str:
        return posixpath.join(self.root, "checkpoint")

    def _store(self) -> DataFrame:
        return self.spark.read.schema(self.fact_schema).parquet(self.store_path)

    def initialise(self) -> None:
        """Creates the empty fact store; appending nothing leaves an existing store as it is."""
        empty = self.spark.createDataFrame([], self.fact_schema)
        empty.write.mode("append").partitionBy(*self.key_cols, BATCH).parquet(self.store_path)

    @staticmethod
    def _match(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
        """Semi or anti join on ``cols`` in which NULL keys are equal."""
        other = right.select([F.col(c).alias(f"_{c}") for c in cols])
        return left.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols], how)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        facts = stored(self.facts(batch).dropDuplicates(self.key_cols + ["id"]), "stream-facts")
        touched = facts.select(*self.key_cols).distinct()
        prior = self._match(self._store().filter(F.col(BATCH) < batch_id), touched, self.key_cols, "left_semi")
        new = self._match(facts, prior, self.key_cols + ["id"], "left_anti").withColumn(BATCH, F.lit(batch_id).cast("long"))
        new.write.mode("append").partitionBy(*self.key_cols, BATCH).parquet(self.store_path)
        current = (self._match(self._store().filter(F.col(BATCH) <= batch_id), touched, self.key_cols, "left_semi")
                   .drop(BATCH).dropDuplicates(self.key_cols + ["id"]))
        (self.aggregate(current).withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(self.result_path))

    def receive(self, batch: DataFrame, batch_id: int) -> None:
        """Keeps the rows of a micro-batch until they are counted."""
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(self.received_path)

    def count_received(self, schema: T.StructType) -> None:
        """Counts the rows of all batches that no result covers yet. Results are
        written last, so a run that was stopped before is made up for."""
        tagged = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        self.spark.createDataFrame([], tagged).write.mode("append").partitionBy(BATCH).parquet(self.received_path)
        results = self.aggregate(self._store().drop(BATCH)).withColumn(BATCH, F.lit(0).cast("long")).schema
        self.spark.createDataFrame([], results).write.mode("append").parquet(self.result_path)
        counted = self.spark.read.schema(results).parquet(self.result_path).agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]
        new = self.spark.read.schema(tagged).parquet(self.received_path).where(F.col(BATCH) > counted)
        latest = new.agg(F.max(BATCH)).first()[0]
        if latest is not None:
            self.process_batch(new.drop(BATCH), latest)

    def run(self, source: DataFrame, available_now: bool = True) -> None:
        """Runs the streaming query over ``source`` (a streaming DataFrame);
        with ``available_now`` it processes what is there and stops."""
        self.initialise()
        writer = (source.writeStream.foreachBatch(self.receive if available_now else self.process_batch)
                  .option("checkpointLocation", self.checkpoint_path))
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.start()
        if available_now:
            query.awaitTermination()
            self.count_received(source.schema)

    def result(self, result_schema: T.StructType) -> DataFrame:
        """The current aggregate: per group, the row of the latest batch."""
        schema = T.StructType(list(result_schema.fields) + [T.StructField(BATCH, T.LongType())])
        r = self.spark.read.schema(schema).parquet(self.result_path)
        value_cols = [c for c in result_schema.fieldNames() if c not in self.group_cols]
        latest = r.groupBy(*self.group_cols).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_v"))
        return latest.select(*self.group_cols, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
