import pytest

from kerbside.session import shuffles_in_parts, splits_of_at_most

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    "usual, within",
    [(None, 2 << 20), ("1GB", 2 << 20), ("1m", 1 << 20), ("4096", 4096)],
)
def test_input_split_size_is_capped_and_restored_on_exit(spark, usual, within):
    session = spark.newSession()
    if usual:
        session.conf.set(MAX_PARTITION_BYTES_KEY, usual)
    with splits_of_at_most(session, 2 << 20):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(within)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == usual


@pytest.mark.parametrize(
    "usual, within", [((None, None), (20, 2 << 20)), (("50", "1m"), (50, 1 << 20))]
)
def test_shuffle_partition_size_is_capped_and_restored_on_exit(spark, usual, within):
    session = spark.newSession()
    suffixes = (
        "coalescePartitions.initialPartitionNum",
        "advisoryPartitionSizeInBytes",
    )
    config_keys = [f"spark.sql.adaptive.{suffix}" for suffix in suffixes]
    for key, value in zip(config_keys, usual):
        if value:
            session.conf.set(key, value)
    with shuffles_in_parts(session, 20, 2 << 20):
        assert tuple(int(session.conf.get(key)) for key in config_keys) == within
    assert tuple(session.conf.get(key, None) for key in config_keys) == usual
