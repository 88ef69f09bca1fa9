"""The customer history kept current from a stream of customer records that arrive in any order.

The stream keeps every customer's records as the state of a streaming
aggregation.  A record, however late, sends all records of its customer on,
from which the customer's versions are built again and replace the written
ones.  A record that is known already gives the same versions again.  State
and progress lie in the stream's checkpoint folder: a restarted stream goes on
at the first batch that was not finished, and a batch that runs again replaces
the same customers by the same versions.

The state holds a time, a country and a limit for each record; it never
expires, as records may come years late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.maintenance import CustomerTable
from starloom.plans.sales import customer_history
from starloom.session import stable_path
from starloom.sources import SCHEMAS

#: Files that one batch takes at most.  Every batch visits all state partitions, so that many small ones cost more.
FILES_PER_BATCH = 256


class CustomerHistoryTable(CustomerTable):
    """The written customer history; an upsert replaces all versions of the customers it names."""

    schema = T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType()),
        T.StructField("country_id", T.IntegerType()), T.StructField("credit_limit", T.DecimalType(9, 2)),
        T.StructField("credit_type", T.StringType())])

    def merge(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        others = stored.join(batch.select("customer_id").distinct(), "customer_id", "left_anti")
        return others.unionByName(batch)


def changed_customers(records: DataFrame) -> DataFrame:
    """From a stream of customer records, all known records of each customer that a batch has records of."""
    known = F.collect_set(F.struct("updated_at", "country_id", "credit_limit"))
    return records.groupBy("customer_id").agg(known.alias("records"))


def refresh_customer_history(spark: SparkSession, incoming: str, table: CustomerHistoryTable, checkpoint: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process the customer record files that arrived in ``incoming``; returns the history."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(customer_history(batch.select("customer_id", F.inline("records"))))

    stream = (spark.readStream.schema(SCHEMAS["customer_accounts"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(incoming))
    (changed_customers(stream).writeStream.queryName("customer_history").outputMode("update").foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return table.current()


def customer_history_stream_job(spark: SparkSession, incoming: str) -> DataFrame:
    """The customer history kept by streaming ``incoming``."""
    base = stable_path(spark, "customer_history_stream", incoming)
    return refresh_customer_history(spark, incoming, CustomerHistoryTable(spark, os.path.join(base, "table")),
                                    os.path.join(base, "checkpoint"))
