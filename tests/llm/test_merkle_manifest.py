from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from cohortlake.llm import merkle_manifest
from cohortlake.llm.merkle_manifest import Manifest

COLUMNS = merkle_manifest.LEAF_COLUMNS


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[c] for c in COLUMNS)])


def proofs(hashes):
    """The root over a list of hashes, and for each the siblings on its way up:
    lists of (hashes to the left, hashes to the right)."""
    ways, level = [[] for _ in hashes], [(h, [i]) for i, h in enumerate(hashes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 8):
            run = level[start : start + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1 :])))
            above.append((sha(*[h for h, _ in run]), [i for _, below in run for i in below]))
        level = above
    return level[0][0], ways


def brute_force(rows, changed):
    """What the check gives for ``rows`` when ``changed`` is what they hold now."""
    groups = defaultdict(list)
    for row, now in zip(rows, changed):
        groups[row["lang"]].append((row["doc_id"] is not None, row["doc_id"], digest(row), None if now is None else digest(now)))
    labels = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: proofs([leaf for *_, leaf, _ in sorted(groups[g])]) for g in labels}
    root, above = proofs([trees[g][0] for g in labels])
    out = []
    for g, way_up in zip(labels, above):
        for (_, doc_id, leaf, now), way in zip(sorted(groups[g]), trees[g][1]):
            folded = now
            for left, right in [*way, *way_up]:
                folded = folded and sha(left, folded, right)
            siblings = [h for pair in [*way, *way_up] for h in pair]
            out.append((doc_id, leaf, trees[g][0], root, sha(*siblings), folded, folded == root))
    return sorted(out, key=str)


def _rows(n):
    langs = ["en"] * 6 + ["de", None, "fr"]
    rows = [{"doc_id": i * 701 % n, "source": f"s{i % 3}", "lang": langs[i % 9], "n_chars": i, "text": f"Text É {i}" if i % 11 else None} for i in range(n)]
    return [*rows, {"doc_id": n, "source": None, "lang": "xx", "n_chars": None, "text": ""}]


@pytest.mark.parametrize("near", [0, 20, 30_000])
def test_changed_and_missing_rows(spark, scratch, monkeypatch, near):
    monkeypatch.setattr(merkle_manifest, "BROADCAST_NODES", near)
    rows = _rows(700)
    changed = [None if i % 50 == 7 else r | {"text": "other"} if i % 5 == 3 else r for i, r in enumerate(rows)]
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    manifest = Manifest.write(spark.createDataFrame(rows, schema), f"{scratch}/manifest")
    found = manifest.verify(spark.createDataFrame([r for r in changed if r], schema), f"{scratch}/check")
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(rows, changed)


@pytest.mark.parametrize("n", [1, 8, 9])
def test_small_trees(make_docs, scratch, n):
    docs = make_docs([(i, str(i)) for i in range(n)])
    rows = [r.asDict() for r in docs.collect()]
    found = Manifest.write(docs, f"{scratch}/manifest").verify(docs, f"{scratch}/check")
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(rows, rows)


def test_repeated_rows_and_null_ids(make_docs, scratch):
    docs = make_docs([(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None)]).selectExpr("*", "1 as tree", "2 as position", "3 as label")
    found = Manifest.write(docs, f"{scratch}/manifest").verify(docs, f"{scratch}/check").collect()
    assert len(found) == 5 and all(r["verified"] for r in found)


def test_empty_table(make_docs, scratch):
    manifest = Manifest.write(make_docs([]), f"{scratch}/manifest")
    assert manifest.root is None
    assert manifest.verify(make_docs([(1, "new")]), f"{scratch}/check").count() == 0
