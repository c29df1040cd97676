"""Ranked search against plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import lexical_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
ROWS = "{}_id long, text string, n int, terms string"


def bag(text):
    return Counter(re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or ""))


def ranked(docs, items, k):
    """Every item's best documents by the scoring formula, one pair at a time."""
    bags = [(i, bag(text)) for i, text in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(term for _, b in bags for term in b)
    found = []
    for item, text in items:
        scores = []
        for doc, b in bags:
            m = 75 + 25 * sum(b.values()) * n_docs // max(length, 1)
            scores.append((-sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 12 * m))
                                for t, n in bag(text).items() if t in b), doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(found)


def searched(spark, docs, items, k):
    frames = [spark.createDataFrame([(*row, 1, "own") for row in rows], ROWS.format(name)).repartition(3)
              for name, rows in (("doc", docs), ("item", items))]
    return sorted(map(tuple, lexical_search.search_documents(*frames, k).collect()))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    words = ["Éa", "éa", "b2", "B2", "over", "lazy", "日本", *(f"w{i}" for i in range(30))]
    docs = [(i, pick.choice(" ,.-_\n").join(pick.choices(words, k=pick.randint(1, 40)))) for i in range(200)]
    docs += [(i, docs[i % 7][1]) for i in range(200, 260)]  # many copies
    docs += [(260, None), (261, ""), (262, "?!"), (263, "over " * 5000)]
    items = [(i, " ".join(pick.choices(words, k=8))) for i in range(12)] + [(12, None), (13, "?"), (14, "unheard"), (15, "over over")]
    return docs, items


def test_equals_scoring_every_pair(spark, rows):
    docs, items = rows
    assert searched(spark, docs, items, 5) == ranked(docs, items, 5)


def test_items_are_searched_in_turns(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 60)
    monkeypatch.setattr(lexical_search, "CELLS", 16)
    assert searched(spark, docs, items, 3) == ranked(docs, items, 3)


def test_empty_tables_and_repeated_rows(spark):
    assert searched(spark, [], [(1, "a")], 3) == searched(spark, [(1, "a")], [], 3) == []
    docs = [(1, "a b"), (1, "a b"), (None, "a"), (2, "c")]
    assert [r[:3] for r in searched(spark, docs, [(5, "a"), (5, "a")], 3)] == [(5, 1, 1), (5, 2, 1)]
