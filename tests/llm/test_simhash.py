"""Fingerprints, their links and groups against a brute-force version."""

from __future__ import annotations

import itertools
import random

import xxhash

from rowtrail.llm.components import components
from rowtrail.llm.simhash import drop_near_copies, fingerprint, near_copies, near_fingerprints

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", lower) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, linked):
    """Least item reachable from each item."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \t\n", "One", "Two words", "Éa É b c d E\x0bF", "a b c " * 50, "x" * 10000]
    texts += [" ".join(random.Random(i).choices("abcdefg", k=i)) for i in range(1, 40)]
    for text in texts:
        assert fingerprint(text) == plain_fingerprint(text), text


def test_every_link_is_found(spark):
    rng = random.Random(5)
    prints = [0, (1 << 64) - 1] + [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for n in (1, 2, 3, 3, 4):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [p - (p >> 63 << 64) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed + signed[:9]], "fingerprint long")
    for bits in (0, 1, 2, 3, 5):
        want = {
            (min(a, b), max(a, b))
            for a, b in itertools.combinations(set(signed), 2)
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits
        }
        found = [tuple(r) for r in near_fingerprints(table, bits).collect()]
        assert len(found) == len(set(found)) and set(found) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups({x for link in links for x in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_survivors(spark):
    base = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=300)) for i in range(4)]
    rows = [(i + 10, t, "given") for i, t in enumerate(base)]
    rows += [(i + 50, t.upper(), None) for i, t in enumerate(base)]  # copies in another case
    rows += [(i + 90, t + " q", None) for i, t in enumerate(base)]  # near copies
    rows += [(3, None, None), (4, "", None), (3, None, None), (None, base[0], None), (None, "alone", None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = near_copies(docs).collect()
    assert len(found) == len(rows)
    known = {d: plain_fingerprint(t) for d, t, _ in rows if d is not None}
    linked = [(a, b) for a, b in itertools.combinations(known, 2) if (known[a] ^ known[b]).bit_count() <= 3]
    want = groups(known, linked)
    for r in found:
        if r.doc_id is not None:
            assert r.component_id == want[r.doc_id] and r.fingerprint == f"{known[r.doc_id]:016x}"
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(want.values())) and ids.count(None) == 2


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0
    assert drop_near_copies(spark.createDataFrame([], DOCS)).count() == 0


def plan_of(frame):
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_meet_without_a_broadcast(spark):
    """Tables that grow with the documents must not be gathered on the driver."""
    prints = spark.createDataFrame([(i * 5,) for i in range(40)], "fingerprint long")
    assert "Broadcast" not in plan_of(near_fingerprints(prints))
    assert "Broadcast" not in plan_of(near_copies(spark.createDataFrame([(1, "a b", None), (2, "a b", None)], DOCS)))


def test_copies_are_dropped_without_a_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, "a b", None), (3, "c d e f", None)], DOCS)
    assert "Broadcast" not in plan_of(drop_near_copies(docs))
