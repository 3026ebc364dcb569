"""Test that direct routing and relaying through hubs produce identical results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carrel.llm.language_model import PitmanYor, score_documents
from carrel.llm.parcels import Inbox, Router

SHARDS = 64
SENDERS = [SHARDS + (task << 32) + block for task in range(16) for block in range(4)]


def run_exchange(
    spark, router: Router, messages: list[pa.Table]
) -> tuple[dict[int, Inbox], int]:
    """Route the messages and return the inbox for each address and the total messages received."""
    received = router.forward(
        spark.createDataFrame(pa.concat_tables(messages))
    ).toArrow()
    addresses = received["address"].to_numpy()
    inboxes = {
        int(addr): Inbox.open(received.filter(addresses == addr))
        for addr in np.unique(addresses)
    }
    return inboxes, len(received)


@pytest.mark.parametrize("relayed, parcels", [(False, SHARDS**2), (True, SHARDS**1.5)])
def test_replies_are_complete_and_in_request_order(spark, relayed, parcels):
    router = Router(SHARDS, relayed)
    rng = np.random.default_rng(0)
    payloads = {sender: rng.integers(1 << 40, size=2_000) for sender in SENDERS}
    requests = [
        router.send(sender, values % SHARDS, value=values)
        for sender, values in payloads.items()
    ]
    shard_inboxes, num_received = run_exchange(spark, router, requests)
    assert max(sum(map(len, requests)), num_received) <= parcels

    all_values = np.concatenate(list(payloads.values()))
    for shard, inbox in shard_inboxes.items():
        assert (
            inbox["value"].tolist() == all_values[all_values % SHARDS == shard].tolist()
        )

    replies = [
        router.reply(inbox, negated=-inbox["value"]) for inbox in shard_inboxes.values()
    ]
    sender_inboxes, num_received = run_exchange(spark, router, replies)
    assert max(sum(map(len, replies)), num_received) <= parcels
    for sender, values in payloads.items():
        assert (
            sender_inboxes[sender].as_asked(values % SHARDS)["negated"].tolist()
            == (-values).tolist()
        )


def test_relayed_routing_does_not_change_scores(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    prior = PitmanYor(burn_in=1, samples=2)
    direct, relayed = (
        score_documents(
            docs,
            F.col("doc_id") % 5 > 0,
            prior=prior,
            shard_bytes=16_000,
            direct_shards=limit,
        ).collect()
        for limit in (1_000, 1)
    )
    assert len(direct) == docs.count()
    assert sorted(direct) == sorted(relayed)


@pytest.mark.parametrize("texts", [[], [None, "", " ", "a a a", "a a a", "b " * 40]])
def test_relayed_routing_handles_empty_shards(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    settings = {"prior": PitmanYor(burn_in=0, samples=1), "shard_bytes": 8}
    direct, relayed = (
        sorted(
            score_documents(
                docs, F.lit(True), direct_shards=limit, **settings
            ).collect()
        )
        for limit in (1_000, 0)
    )
    assert len(direct) == len(texts)
    assert direct == relayed
