"""Repeated keys against plain counting."""

import random
from collections import Counter

import pytest

from ledgermatch.llm import repeats


@pytest.mark.parametrize("at_once", [1, 50, 1 << 21])
def test_all_places_of_repeated_keys(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "PACKED_AT_ONCE", at_once)
    rng = random.Random(8)
    keys = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(3000)]
    rows = [(rng.randrange(-9, 1 << 40), i, rng.sample(keys, rng.randrange(6)) + [keys[0]] * (i % 2)) for i in range(700)] + [(5, 1, None), (6, 1, [])]
    found = repeats.repeated_keys(spark.createDataFrame(rows, "node long, size int, keys array<long>").repartition(7)).collect()
    places = Counter(key for _, _, own in rows for key in own or [])
    want = [(key, node, size, place) for node, size, own in rows for place, key in enumerate(own or []) if places[key] > 1]
    assert Counter(tuple(r)[1:] for r in found) == Counter(w[1:] for w in want)
    groups = lambda rows: Counter(frozenset(Counter(r[1:] for r in rows if r[0] == key).items()) for key in {r[0] for r in rows})
    assert groups([tuple(r) for r in found]) == groups(want)
