"""One-to-one matching and device clusters against plain-Python versions."""

import pytest

from ledgermatch.operators import graph
from ledgermatch.plans import queries as Q
from tests.conftest import data_dir


def _key(v):
    return (v is None, v if v is not None else 0)


def test_device_clusters_equal_union_find(spark):
    bank = Q.staged_bank_frame(spark, data_dir("sf0.001"))
    edges = [(r.sender_account, r.device_hash) for r in bank.select(
        "sender_account", "device_hash").where("sender_account IS NOT NULL AND device_hash IS NOT NULL")
        .distinct().collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, dev in edges:
        a, b = find(("s", s)), find(("d", dev))
        if a != b:
            parent[a] = b
    groups = {}
    for s, dev in edges:
        groups.setdefault(find(("s", s)), (set(), set()))
        groups[find(("s", s))][0].add(s)
        groups[find(("s", s))][1].add(dev)
    want = {}
    for senders, devices in groups.values():
        for s in senders:
            want[s] = (min(senders), len(senders), len(devices))
    got = {r.sender_account: (r.cluster_id, r.cluster_size, r.devices)
           for r in graph.shared_device_clusters(bank).collect()}
    assert got == want


def test_device_chain_forms_one_cluster(spark):
    # Made-up accounts: each sender shares a device with the next one, a long chain.
    rows = []
    for i in range(40):
        rows.append((f"S{i:03d}", f"D{i:03d}"))
        rows.append((f"S{i + 1:03d}", f"D{i:03d}"))
    rows.append(("LONE", "DX"))
    bank = spark.createDataFrame(rows, "sender_account string, device_hash string")
    got = {r.sender_account: (r.cluster_id, r.cluster_size, r.devices)
           for r in graph.shared_device_clusters(bank).collect()}
    assert got["S040"] == ("S000", 41, 40)
    assert got["LONE"] == ("LONE", 1, 1)
    assert len({v for k, v in got.items() if k != "LONE"}) == 1
