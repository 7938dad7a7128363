"""Near-duplicate groups against fingerprints and links found by brute force."""

from __future__ import annotations

import itertools
import random
import re

import xxhash

from marquee.llm import simhash
from marquee.llm.components import connected_components


def plain_fingerprint(text, shingle=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not found:
        return 0
    runs = [" ".join(found[k:k + shingle]) for k in range(max(1, len(found) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force_on_odd_texts(odd_documents, odd_texts, folder):
    rows = simhash.near_duplicates(odd_documents, folder).collect()
    prints = {k: plain_fingerprint(t) for k, t in enumerate(odd_texts)}
    links = [(a, b) for a, b in itertools.combinations(prints, 2)
             if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components_of(prints, links)
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_links_connect_all_pairs_within_the_distance(spark, folder):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
              for c in centres for _ in range(15)} | {rng.getrandbits(64) for _ in range(50)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    near = simhash._with_possible_neighbours(table, 4)
    found = connected_components(simhash.linked_fingerprints(near, 4), folder).collect()
    links = [(a, b) for a, b in itertools.combinations(signed, 2)
             if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    expected = components_of(signed, links)
    assert {r["node"]: r["root"] for r in found} == {k: v for k, v in expected.items() if k != v}


def test_long_chains_and_rings_become_one_component(spark, folder):
    links = [(k + 1, k) for k in range(200)] + [(200, 0), (301, 300)]
    found = connected_components(spark.createDataFrame(links, "high long, low long"), folder)
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(1, 201)} | {(301, 300)}


def test_empty_table(spark, odd_documents, folder):
    assert simhash.near_duplicates(odd_documents.limit(0), folder).collect() == []
