import numpy as np
import pytest

from kerbside.llm import parcels
from kerbside.llm.parcels import ShardExchange, unpack_blocks
from tests.support.compare import rows_of


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["directly", "over two relays"])
def test_routes_every_record_to_one_shard_by_key(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    exchange = ShardExchange(shards=11)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.pack("pairs", np.stack([ids % 200, ids]), ids % 200)
            yield exchange.pack("keys", ids[None] % 200, ids % 200)
            yield exchange.pack("nothing", ids[None, :0], ids[:0])

    def unpack_shard(shard):
        keys, ids = unpack_blocks(shard, "pairs", 2)
        return [np.unique(keys)], [np.unique(unpack_blocks(shard, "keys", 1))], [ids]

    packed_df = exchange.send(spark.range(0, 3000, 1, 2), pack_batches)
    assert packed_df.count() <= 2 * 2 * min(fan_out, exchange.shards)
    shards = rows_of(
        exchange.deliver(
            packed_df,
            unpack_shard,
            "keys array<long>, other_keys array<long>, numbers array<long>",
        )
    )
    assert len(shards) == exchange.shards and all(
        keys == other_keys for keys, other_keys, _ in shards
    )
    assert sorted(key for keys, *_ in shards for key in keys) == list(range(200))
    assert sorted(record_id for *_, ids in shards for record_id in ids) == list(
        range(3000)
    )
