"""The dataset manifest against one worked out in plain Python."""

import hashlib
import zlib

import pytest

from ledgerframe.llm.manifest import FANOUT, dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def fold(nodes):
    """The root of a tree and, for each leaf, its siblings (left, right) from level to level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(places):
            run = nodes[p // FANOUT * FANOUT:(p // FANOUT + 1) * FANOUT]
            paths[k].append(("".join(run[:p % FANOUT]), "".join(run[p % FANOUT + 1:])))
        nodes = [sha("".join(nodes[k:k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
        places = [p // FANOUT for p in places]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    built = [fold([leaf(r) for r in tree]) for tree in trees]
    root, tops = fold([subroot for subroot, _ in built])
    for tree, (subroot, paths), top in zip(trees, built, tops):
        for row, path in zip(tree, paths):
            path = path + top
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]) if changed else row[4]
            node = leaf((*row[:4], text))
            for left, right in path:
                node = sha(left + node + right)
            yield row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in path)), node, node == root


def rows_of(counts):
    texts = ["Plain text", "all small", None, "", "ÄÖ Ünder Z", "A" * 5000]
    return [(None if k == 3 else 7 * k % 1009 + 2000 * s, source, [None, "en"][k % 2], k, texts[k % 6], "x", 1)
            for s, (source, n) in enumerate(counts.items()) for k in range(n)]


@pytest.mark.parametrize("counts", [
    {"one": 1}, {"a": 2, None: 1}, {"hot": 300, "": 17, None: 16, "é": 1, "z": 33},
    {f"s{k}": 1 + k % 2 for k in range(20)}])
def test_manifest_equals_plain_python(spark, counts):
    rows = rows_of(counts)
    rows += rows[:2] * (len(rows) > 100)  # repeated rows
    found = dataset_manifest(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)
    assert len(rows) < 100 or {r.verified for r in found} == {True, False}


def test_no_rows(spark):
    assert dataset_manifest(spark, spark.createDataFrame([], SCHEMA)).count() == 0
