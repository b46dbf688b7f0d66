"""Text operators against brute force, on small made-up documents with odd rows."""

import random
from collections import Counter

import pytest

from ledgermatch.llm import neardup, quality, secrets

SCHEMA = "text string, doc_id long, lang string, source string, n_chars long, bands string, component_id int"


def frame(spark, texts):
    return spark.createDataFrame([(t, i, None, "site", None, "x", 5) for i, t in texts.items()], SCHEMA)


def words(rng, count):
    return [rng.choice("abcdefgh") + str(rng.randrange(5000)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "ONE  two", 5: "é É"}
    for base in range(12):
        original = words(rng, 80)
        for copy in range(6):
            edited = list(original)
            for _ in range(copy):
                edited[rng.randrange(80)] = "new" + str(rng.randrange(10**6))
            found[100 * base + 10 + copy] = " ".join(edited[:40]) + "\n" + " ".join(edited[40:])
    found[5000] = " ".join(words(rng, 300_000))  # longer than a block
    return found


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    group = {d: d for d in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = neardup.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_large_mixed_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    expected = {tuple(r) for r in neardup.near_duplicates(frame(spark, texts)).collect()}
    monkeypatch.setattr(neardup, "SMALL_BUCKET", 1)
    monkeypatch.setattr(neardup, "BLOCK_SETS", 2)
    assert {tuple(r) for r in neardup.near_duplicates(frame(spark, texts)).collect()} == expected


def test_quality_on_held_out_labels(spark):
    rng = random.Random(2)
    good = lambda: " ".join(words(rng, 60)) + "."
    junk = lambda: " ".join(w + "$$$!!" for w in words(rng, 60))
    texts = {i: (good() if i % 3 else junk()) for i in range(300)} | {900: None, 901: ""}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(150, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.score(frame(spark, texts), labels).collect()}
    assert len(kept) == 302 and not kept[900] and not kept[901]
    assert sum(kept[i] == bool(i % 3) for i in range(150, 300)) >= 148


def test_sites_with_little_data_stay_near_the_common_share(spark):
    sites = spark.createDataFrame([("a", 100, 90.0), ("b", 100, 10.0)], "host string, n long, good double")
    alike = spark.createDataFrame([("a", 100, 50.0), ("b", 100, 50.0)], "host string, n long, good double")
    assert quality._shrinkage(sites, 0.5) < 3 and quality._shrinkage(alike, 0.5) == 1000


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials and look-alikes.
    token = "3f9a0c4be81d77a2650fbb1c9e44d0a7c2b8e913"
    texts = {0: None, 1: "", 2: f'set token = "{token}" and go', 3: f"see commit {token} there", 4: f"a {'word ' * 50}", 5: f'token = "{token}" token = "{token}"'}
    docs = frame(spark, texts)
    found = secrets.scan(docs)
    assert Counter(r.doc_id for r in found.collect()) == {2: 1, 5: 2}
    assert {(r.start, r.value) for r in found.where("doc_id = 2").collect()} == {(13, token)}
    masked = {r.doc_id: r.text for r in secrets.mask(docs, found).collect()}
    assert masked[2] == 'set token = "[secret]" and go' and masked[3] == texts[3] and masked[0] is None


def test_secrets_in_the_forms_they_leak_in(spark):
    # Made-up credentials, and texts that only speak of some.
    key = "3f9a0c4be81d77a2650fbb1c9e44d0a7c2b8e913"
    leaks = {f"API_KEY={key}": key, f"get https://x.org/a?access_token={key}&b=1": key, 'password = "S3cr3tPass1"': "S3cr3tPass1",
             "password: correctHorseBatteryStaple": "correctHorseBatteryStaple", f'"client_secret": "{key[:22]}==", "a": 1': key[:22] + "==", "line\nDB_PWD='k9#Lm2!q'": "k9#Lm2!q"}
    harmless = [f"commit={key}", "the token: required", "password = ${TOKEN}", "Author: Jane", "auth: none", "a secret is", "sha256: " + key]
    texts = [*leaks, *harmless]
    docs = frame(spark, dict(enumerate(texts)))
    found = secrets.scan(docs)
    assert {texts[r.doc_id]: r.value for r in found.collect()} == leaks
    masked = {r.doc_id: r.text for r in secrets.mask(docs, found).collect()}
    assert masked == {i: t.replace(leaks.get(t, "\0"), "[secret]") for i, t in enumerate(texts)}


@pytest.mark.parametrize("run", [neardup.near_duplicates, secrets.scan])
def test_empty_tables(spark, run):
    assert run(frame(spark, {0: "x"}).limit(0)).count() == 0
