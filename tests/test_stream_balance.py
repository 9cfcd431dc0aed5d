"""Tests that a micro-batch of raw files is balanced across partitions, regardless of how the files were packed."""

from pyspark.sql import functions as F

from kerbside.plans.raw_store import RawStore
from kerbside.streaming.warehouse import LiveWarehouse

NUM_FILES = 4000


def test_polls_in_one_packed_file_are_distributed_across_partitions(spark, tmp_path):
    partition_sizes = []

    class SpyWarehouse(LiveWarehouse):
        def absorb(self, batch_df):
            partition_sizes.extend(
                count
                for _, count in batch_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )

    # The payloads are synthetic and only need to be hard to compress.
    files_df = spark.range(NUM_FILES).selectExpr(
        "concat('raw/arrivals/S', id, '/arrivals_20260325_120000.json') AS file_path",
        "array_join(transform(sequence(1, 32), part -> sha2(concat(id, '/', part), 256)), '') AS file_text",
    )
    store = RawStore(spark, str(tmp_path))
    store.deliver(files_df)
    SpyWarehouse.of_lake(spark, str(tmp_path)).start(store.stream()).awaitTermination()
    assert sum(partition_sizes) == NUM_FILES and max(partition_sizes) < 0.4 * NUM_FILES
