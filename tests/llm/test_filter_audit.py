"""The filter report against a document-by-document count in every order."""

import itertools
import re
from collections import defaultdict

from ledgerframe.llm.diagrams import Diagram
from ledgerframe.llm.filter_audit import FILTERS, filter_interactions

SPACES = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, mask int, part string"


def failures(doc, docs):
    text = doc[1] or ""
    words = [w for w in re.split(SPACES, text) if w]
    earlier = [d for d in docs if (d[1] or "") == text and (d[0] is not None) and (doc[0] is None or d[0] < doc[0])]
    return {name for name, fails in zip(FILTERS, [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search("[#$%&*|]", text), earlier]) if fails}


def expected(docs, labels):
    parts = defaultdict(list)
    for doc in docs:
        parts[doc[2] or ""].append((failures(doc, docs), labels.get(doc[0], (0, 0))))
    for part, rows in parts.items():
        removed_by = dict.fromkeys(FILTERS, 0)
        report = []
        for order in itertools.permutations(FILTERS):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                failing = sum(name in r[0] for r in rows)
                removed_by[name] += len(gone)
                report.append((name, part, "".join(order), step, len(left), len(gone), failing - len(gone),
                               sum(r[0] == {name} for r in rows), sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)))
        yield from ((*row, removed_by[name]) for name, *row in report)


def test_report_equals_a_count_of_documents(spark):
    varied = " ".join(f"word{k}" for k in range(210))
    texts = [varied, varied, varied + " $", "same " * 300, "LOUD " * 200, None, "", " \t", " x" * 20, varied.upper() + "é|", "A" * 3 + "b" * 97,
             "A" * 4 + "b" * 96, " ".join(f"w{k % 100}" for k in range(200)), " ".join(f"w{k % 99}" for k in range(200))]
    docs = [(k, text, ["en", "de", None, ""][k % 4], 1, "x") for k, text in enumerate(texts * 3)] + [(None, varied, "en", 1, "x")]
    marks = [(k, [0, 1, None][k % 3], k % 2) for k in range(0, 40, 2)] + [(None, 1, 1)]
    report = filter_interactions(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))
    labels = {k: (q, t) for k, q, t in marks if k is not None}
    assert sorted(map(tuple, report.collect())) == sorted(expected(docs, labels))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark.createDataFrame([], SCHEMA), empty).count() == 0


def test_equal_subdiagrams_are_stored_once():
    # Three levels without any documents: one node for each level and one leaf.
    assert len(Diagram("abc", {0: (0,)}).nodes) == 4
