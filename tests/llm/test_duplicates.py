"""Exact copies, similar documents and repeated passages, against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerframe.llm import jaccard, repeats
from ledgerframe.llm.collection_bwt import suffix_order
from ledgerframe.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ledgerframe.llm.jaccard import drop_similar, link_similar
from ledgerframe.llm.repeats import drop_repeats, remove_repeats
from ledgerframe.llm.shingles import long_parity, parity, slots_apart
from ledgerframe.llm.tables import new_store, settings
from tests.llm.rows import ODD, documents


def made_up_texts(seed, n=60, words=70):
    """Random words, with copies in which a few words are changed and shared passages."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randrange(1, 7)))
    texts, shared = [], " ".join(word() for _ in range(40))
    for _ in range(n):
        if texts and pick.random() < 0.6:
            own = pick.choice(texts).split(" ")
            for _ in range(pick.randrange(0, 4)):
                own[pick.randrange(len(own))] = word()
        else:
            own = [word() for _ in range(pick.randrange(1, words))]
        if pick.random() < 0.2:
            own.insert(pick.randrange(len(own)), shared)
        texts.append(" ".join(own))
    return texts


def test_exact_duplicates(spark, tmp_path):
    texts = [*ODD, "one two", "onetwo", " one\ttwo ", "one two"]
    docs = documents(spark, tmp_path, texts, repeat=True)
    for digest in ({}, {"digest": lambda body: F.pmod(F.crc32(body.cast("binary")), F.lit(2)).cast("string")}):  # texts that share digests
        rows = find_exact_duplicates(spark, docs, **digest).toPandas()
        assert len(rows) == len(texts) + 3
        bodies = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
        for row in rows.itertuples():
            same = [i for i, b in enumerate(bodies) if b == bodies[row.doc_id]]
            assert row.keep_id == min(same, key=lambda i: (-len(texts[i] or ""), i))
            assert row.group_size == len(same) + sum(i < 3 for i in same)
        assert rows["kept"].sum() == len(set(bodies))
    assert drop_exact_duplicates(spark, docs).columns == docs.columns
    assert drop_exact_duplicates(spark, docs).count() == len(set(bodies))


def brute_components(texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return [len(s) for s in sets], component


def test_similar_documents(spark, tmp_path):
    for seed, words, percent in ((1, 3, 90), (2, 5, 80), (3, 1, 80)):
        texts = made_up_texts(seed) + ODD
        docs = documents(spark, tmp_path, texts, repeat=True)
        rows = link_similar(spark, docs, words, percent).toPandas()
        sizes, components = brute_components(texts, words, percent)
        assert len(rows) == len(texts) + 3
        assert all(r.n_shingles == sizes[r.doc_id] and r.component_id == components[r.doc_id] for r in rows.itertuples())
    assert {r["doc_id"] for r in drop_similar(spark, docs, words, percent).select("doc_id").collect()} == set(components)


def test_sets_with_common_signatures_meet_by_rare_tokens(spark, tmp_path, monkeypatch):
    """Most of each text is a passage that all share; some texts differ by one word."""
    monkeypatch.setattr(jaccard, "COMMON", 3)
    used, rare_tokens = [], jaccard._rare_tokens
    monkeypatch.setattr(jaccard, "_rare_tokens", lambda *args: used.append(1) or rare_tokens(*args))
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    shared, texts = [word() for _ in range(120)], []
    for k in range(120):
        own = [word() for _ in range(30)]
        texts.append(" ".join(shared + own))
        if k % 3 == 0:
            own[pick.randrange(30)] = word()
            texts.append(" ".join(shared + own))
    pick.shuffle(texts)
    rows = link_similar(spark, documents(spark, tmp_path, texts), 3, 90).toPandas()
    _, components = brute_components(texts, 3, 90)
    assert used and len(set(components)) == 120
    assert all(r.component_id == components[r.doc_id] for r in rows.itertuples())


def test_parities_differ_by_no_more_than_the_sets():
    pick = np.random.default_rng(4)
    for size, other, both in ((300, 300, 250), (700, 500, 450), (5000, 400, 300), (1, 1, 0)):
        tokens = pick.integers(0, 1 << 64, size + other - both, dtype=np.uint64)
        a, b = tokens[:size], tokens[size - both:]
        apart = slots_apart(long_parity(a), np.stack([long_parity(b)] * 2))
        assert len(set(apart)) == 1 and 0 < apart[0] <= size + other - 2 * both
        assert (size + other - 2 * both - apart[0]) % 2 == 0


def test_texts_that_share_a_passage_only_stay_where_they_are(spark, tmp_path, monkeypatch):
    moved, in_groups = [], jaccard._in_groups
    monkeypatch.setattr(jaccard, "_in_groups", lambda docs, places, *args: moved.append(places.count()) or in_groups(docs, places, *args))
    pick = random.Random(10)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    passages = [" ".join(word() for _ in range(576)) for _ in range(40)]
    texts = [" ".join([passage, *(word() for _ in range(130))]) for passage in passages for _ in range(5)]
    texts += [texts[0] + " end", texts[1] + " end"]
    rows = link_similar(spark, documents(spark, tmp_path, texts), 5, 80).toPandas()
    assert sorted(rows.doc_id[rows.component_id != rows.doc_id]) == [200, 201]
    assert sum(moved) < 20


def test_only_texts_with_a_possible_match_are_shuffled(spark, tmp_path, monkeypatch):
    shuffled, texts_of = [], jaccard._texts_of
    monkeypatch.setattr(jaccard, "_texts_of", lambda *args: shuffled.append(texts_of(*args)) or shuffled[-1])
    pick = random.Random(9)
    texts = [" ".join("".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(60)) for _ in range(300)]
    texts += [texts[0] + " end", texts[1] + " end"]
    docs = documents(spark, tmp_path, texts)
    rows = link_similar(spark, docs, 3, 90).toPandas()
    assert sorted(rows.doc_id[rows.component_id != rows.doc_id]) == [300, 301]
    assert shuffled and all({0, 1, 300, 301} <= {r.doc_id for r in part.collect()} and part.count() < 30 for part in shuffled[:1])


def test_parities_differ_by_no_more_than_the_sets():
    random_sets = np.random.default_rng(1)
    for shared, left, right in ((0, 0, 3), (200, 10, 12), (900, 400, 0)):
        tokens = random_sets.integers(0, 1 << 63, shared + left + right, dtype=np.uint64)
        a, b = tokens[:shared + left], np.concatenate([tokens[:shared], tokens[shared + left:]])
        apart = sum(int(x).bit_count() for x in (parity(a) ^ parity(b)).view(np.uint64))
        assert 0 < apart <= left + right and not (parity(a) ^ parity(a[::-1])).any()


def test_suffix_order():
    pick = random.Random(4)
    for _ in range(100):
        strings = ["".join(pick.choice("ab") for _ in range(pick.randrange(9))).encode() for _ in range(6)]
        starts = np.cumsum([0] + [len(s) for s in strings])
        begin, shared = suffix_order(np.frombuffer(b"".join(strings), np.uint8), starts)
        found = [b"".join(strings)[b:starts[np.searchsorted(starts, b, side="right")]] for b in begin]
        assert found == sorted(s[k:] for s in strings for k in range(len(s)))
        for left, right, n in zip(found, found[1:], shared[1:]):
            assert left[:n] == right[:n] and (left[n:n + 1] != right[n:n + 1] or not left[n:n + 1])


def brute_cut(texts, length=100):
    seen, out = set(), []
    for text in texts:
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - length + 1):
            if (part := body[i:i + length]) in seen:
                gone[i:i + length] = True
            seen.add(part)
        out.append((int(gone.sum()), np.frombuffer(body, np.uint8)[~gone].tobytes()))
    return out


def test_repeated_passages(spark, tmp_path):
    texts = made_up_texts(5, words=200) + [None, "", "short", "é" * 300, "ab" * 400, "naïve 中文 " * 40]
    docs = documents(spark, tmp_path, texts)
    rows = remove_repeats(spark, docs).select("doc.doc_id", "n_removed", "kept").toPandas().set_index("doc_id")
    for doc_id, (removed, kept) in enumerate(brute_cut(texts)):
        assert (rows.n_removed[doc_id], bytes(rows.kept[doc_id])) == (removed, kept)
    assert drop_repeats(spark, docs).columns == docs.columns


def test_passage_shared_by_very_many_texts(spark, tmp_path, monkeypatch):
    """Each text has words of its own around the passage, so no two pieces at its ends are equal."""
    compared, bodies = [], repeats._bodies

    def watched(*args):
        compared.append(bodies(*args))
        return compared[-1]

    monkeypatch.setattr(repeats, "_bodies", watched)
    monkeypatch.setattr(repeats, "COLLECTION_BYTES", 5000)
    pick = random.Random(7)
    own = lambda: "".join(pick.choice("abcdefgh ") for _ in range(120))
    shared = own() + own()
    texts = [own() + shared + own() for _ in range(200)]
    docs = documents(spark, tmp_path, texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):  # so equal strings meet in the comparison
        rows = remove_repeats(spark, docs).select("doc.doc_id", "n_removed", "kept").toPandas().set_index("doc_id")
    for doc_id, (removed, kept) in enumerate(brute_cut(texts)):
        assert (rows.n_removed[doc_id], bytes(rows.kept[doc_id])) == (removed, kept)
    different = compared[0].select("anchor", "body").distinct()
    together = different.groupBy("anchor").agg(F.sum(F.length("body")).alias("n")).agg(F.max("n")).first()[0]
    assert together <= repeats.COLLECTION_BYTES


def test_repeated_passages_of_repeated_and_missing_ids(spark, tmp_path):
    text = " ".join(made_up_texts(6, n=8))
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (8, "new " + text)], "doc_id long, text string")
    kept = sorted(len(r["kept"]) for r in remove_repeats(spark, rows).collect())
    assert kept[:2] == [0, 0] and kept[2] < 100 and kept[3] == len(brute_cut([text])[0][1])


def test_numbers_of_rows_with_equal_ids_are_written_once(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (7, "c"), (7, "d")], "doc_id long, text string")
    numbered = repeats._numbered(new_store(spark, "numbers"), rows)
    assert sorted(r["row"] for r in numbered.collect()) == [0, 1, 2, 3]
    assert all("/numbered/" in path for path in numbered.inputFiles())


def test_cutting_texts_is_one_python_step(spark, tmp_path):
    passage = "".join(map(chr, range(33, 127))) + "passage"
    # é and è start with the same byte, which goes with the passage.
    docs = documents(spark, tmp_path, [passage + "é", "b" + passage + "è c", None])
    cut = drop_repeats(spark, docs).where(F.length("text") > 0)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert {r.doc_id: r.text for r in cut.collect()} == {0: passage + "é", 1: "b c"}
