"""The audit of every filter order, against running the filters one after another."""

import os
import re
from collections import Counter
from itertools import permutations

import pytest

from data_folders import data_root
from streamland.llm import filter_audit as A

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
           "shapley"]


def plain_audit(documents, labels):
    """Apply the five filters left to right for every order, one document at a time."""
    judged, first, fails = {}, {}, {}
    for doc, quality, toxic in labels:
        good, bad = judged.get(doc, (False, False))
        judged[doc] = good or quality == 1, bad or toxic == 1
    for doc, text, _ in sorted(documents, key=lambda row: row[0]):
        first.setdefault(text or "", doc)
    for doc, text, part in documents:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails[doc] = {name for name, failed in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), first[text] != doc]) if failed}
    rows, shapley = [], Counter()
    for part in {part or "" for _, _, part in documents}:
        mine = [doc for doc, _, p in documents if (p or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [doc for doc in left if name in fails[doc]]
                left = [doc for doc in left if name not in fails[doc]]
                shapley[part, name] += len(gone)
                rows.append([part, "".join(order), step, len(left), len(gone),
                             sum(name in fails[doc] for doc in mine) - len(gone), sum(fails[doc] == {name} for doc in mine),
                             *[sum(judged.get(doc, (0, 0))[i] for doc in gone) for i in (0, 1)]])
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


@pytest.mark.parametrize("count", range(1, 6))
def test_swaps_visit_every_order_once(count):
    order, seen = list(range(count)), [tuple(range(count))]
    for place in A.neighbour_swaps(count):
        order[place:place + 2] = order[place + 1], order[place]
        seen.append(tuple(order))
    assert sorted(seen) == list(permutations(range(count)))


def test_audit_of_odd_documents_equals_running_the_filters(spark, work):
    # Texts made up for the test: short, long, repeated, shouting, marked up, empty and null ones, in several parts.
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", "A B C", "", None, " \t\n", long.upper(), "x " * 200, long, "ä\x0bö", "#", "#"]
    parts = ["en", "de", "en", None, "", "en", "de", "de", "en", "de", None, "en", "de"]
    documents = [(i, text, part) for i, (text, part) in enumerate(zip(texts, parts))]
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, None), (7, None, 1), (11, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*row, 1, None) for row in documents],
                                  "doc_id long, text string, lang string, mask int, part string").repartition(3)
    counts = A.failed_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), work)
    assert sorted(map(tuple, A.filter_audit(counts, "ABCDE").select(*COLUMNS).collect())) == plain_audit(documents, labels)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_document_filter_audit_equals_running_the_filters(spark, which):
    folder = os.path.join(data_root(), which)
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    want = plain_audit(read("documents", "doc_id", "text", "lang"), read("labels", "doc_id", "quality", "toxic"))
    assert sorted(map(tuple, A.document_filter_audit(spark, folder).select(*COLUMNS).collect())) == want


def test_no_documents_give_no_rows(spark, work):
    counts = A.failed_filters(spark.createDataFrame([], "doc_id long, text string, lang string"),
                              spark.createDataFrame([], "doc_id long, quality int, toxic int"), work)
    assert A.filter_audit(counts, "ABCDE").count() == 0
