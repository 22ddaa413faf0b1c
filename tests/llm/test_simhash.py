from __future__ import annotations

import random
import re
from collections import Counter

import xxhash

from cohortlake.llm import simhash
from cohortlake.llm.components import connected_components

UPPER = {c: c + 32 for c in range(65, 91)}


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, radius=3):
    """Union of all pairs within the radius, compared one by one."""
    top = {v: v for v in values}

    def find(v):
        while top[v] != v:
            v = top[v]
        return v

    for a in top:
        for b in top:
            if a < b and (a ^ b).bit_count() <= radius:
                top[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def brute_force(docs):
    prints = [(_fingerprint(t), i) for i, t in docs]
    group = _components({p for p, _ in prints})
    least = {}
    for p, i in prints:
        if i is not None:
            least[group[p]] = min(i, least.get(group[p], i))
    return Counter((i, f"{p:016x}", least.get(group[p])) for p, i in prints)


def test_links_join_all_neighbours_in_crowded_and_usual_shards(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 8)
    rng = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(30):
        center = rng.getrandbits(64)
        for _ in range(rng.randint(1, 25)):
            values.add(center)
            center ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    links = simhash.near_links(prints, scratch).collect()
    found = {signed[v]: signed[v] for v in values}
    found.update({r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()})
    expected = _components(values)
    assert len(set(found.values())) == len(set(expected.values()))
    assert len({(found[signed[v]], expected[v]) for v in values}) == len(set(expected.values()))


def test_copies_grow_in_steps_with_the_count():
    steps = [simhash._blocks(10**power, 3) for power in range(3, 16)]
    assert steps[0] == 4 and steps[-1] > 5 and all(b - a in (0, 1) for a, b in zip(steps, steps[1:]))


def test_links_from_more_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "_blocks", lambda count, radius: 5)
    values = [0, 7, 7 << 20, 7 << 61, 15, 1 << 40 | 1 << 9]
    prints = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    links = {(min(a % 2**64, b % 2**64), max(a % 2**64, b % 2**64)) for a, b in simhash.near_links(prints, scratch).collect()}
    nodes = connected_components(spark.createDataFrame([(values.index(a), values.index(b)) for a, b in links], "a long, b long"), scratch).collect()
    assert {r["node"] for r in nodes} == set(range(6)) and {r["component"] for r in nodes} == {0}


def test_components_of_a_chain_and_a_star(spark, scratch):
    links = [(i, i + 1) for i in range(60)] + [(1_000, i) for i in range(1_001, 1_200)] + [(5, 5), (7, 6)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 1_000 for i in range(1_000, 1_200)}


DOCS = [(1, None), (2, ""), (3, " \n"), (None, "two words"), (4, "TWO words"), (5, "one"), (5, "one"), (6, "w " * 90_000), (7, "É é x y z")]


def test_small_rows(make_docs, scratch):
    got = simhash.near_duplicates(make_docs(DOCS), scratch).collect()
    assert Counter((r["doc_id"], f"{r['fingerprint'] % 2**64:016x}", r["component_id"]) for r in got) == brute_force(DOCS)


def test_one_row_of_each_group_stays(make_docs, scratch):
    docs = make_docs(DOCS)
    kept = simhash.drop_near_duplicates(docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7]


def test_empty_table(make_docs, scratch):
    assert simhash.near_duplicates(make_docs([]), scratch).count() == 0


def test_whole_table(spark, corpus_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in simhash.document_near_duplicates(spark, corpus_dir).collect()) == brute_force(docs)
