"""Exact and near duplicates against plain-Python versions."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.helpers import LOWER, documents, prose, words_of
from turnstile.llm.components import components
from turnstile.llm.exact_dedup import drop_duplicates, duplicate_groups
from turnstile.llm.near_duplicates import drop_near_duplicates, near_duplicates

ROWS = ([(1, "One Text"), (2, "one text"), (3, "one  text"), (4, None), (5, ""), (6, "É"), (7, "é"),
         (8, "long " * 50_000), (9, "LONG " * 50_000)] + [(k, "copied everywhere") for k in range(100, 300)])


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_match_plain_grouping(spark, keep):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").translate(LOWER)].append(doc_id)
    best = min if keep == "smallest" else max
    expected = {doc_id: (best(ids), len(ids), doc_id == best(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for doc_id in ids}
    found = duplicate_groups(documents(spark, ROWS), keep=keep).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_of_repeated_rows_one_is_kept(spark):
    found = duplicate_groups(documents(spark, [(1, "a")] * 3 + [(None, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.kept, r.group_size) for r in found) == [
        (0, False, 4), (0, True, 1), (1, False, 4), (1, False, 4), (1, True, 4)]


def test_dropping_duplicates_returns_whole_rows(spark):
    docs = documents(spark, ROWS)
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 6, 7, 8, 100]


def test_dropping_duplicates_keeps_one_of_repeated_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (None, "d"), (None, "D"), (None, "a"), (4, None), (4, None)]
    left = drop_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in left) == [(0, "d"), (1, "a"), (3, "b"), (3, "c"), (4, "")]


def test_no_documents(spark):
    empty = documents(spark, [])
    assert duplicate_groups(empty).count() == near_duplicates(empty).count() == 0


def _shingles(text):
    words = words_of(text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    rows = [(k, prose(k, 60)) for k in range(60)]
    for family, size in ((1000, 300), (2000, 12)):  # the first one needs more than one block
        base = prose(family, 200).split()
        for k in range(size):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"changed{rng.randrange(9)}"
            rows.append((family + k, " ".join(words)))
    rows += [(1, prose(3, 60).upper()), (5000, None), (5001, ""), (5002, "..."), (5003, "two words"), (5004, "Two, words!"),
             (5005, prose(9, 30_000)), (5006, prose(9, 30_000) + " more")]
    rows = [(k, text) for k, (_, text) in enumerate(rows)]
    sets = [_shingles(text) for _, text in rows]
    links, root = [0] * len(rows), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and common >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, rows)).collect()}
    assert [found[k].class_id for k in range(len(rows))] == root
    missed = sum(links) - sum(found[k].n_links for k in range(len(rows)))
    assert 0 <= missed <= 0.005 * sum(links)


def test_pairs_at_the_threshold_are_found_beside_a_large_family(spark):
    rows = []
    for k in range(600):
        words = prose(10_000 + k, 104, 5_000).split()
        rows.append((2 * k, " ".join(words)))
        for at in (30, 60, 103):  # leaves 89 of 111 word sequences in common
            words[at] = "changed"
        rows.append((2 * k + 1, " ".join(words)))
    family = prose(9_999, 200)
    rows += [(5_000 + k, f"{family} end{k}") for k in range(300)]
    found = {r.doc_id: r.n_links for r in near_duplicates(documents(spark, rows)).collect()}
    assert sum(found[2 * k] != 1 for k in range(600)) <= 0.005 * 600
    assert all(found[5_000 + k] == 299 for k in range(300))


def test_near_duplicates_of_odd_rows(spark):
    text = prose(1, 30)
    found = near_duplicates(documents(spark, [(1, text), (1, text), (None, text), (2, None), (2, None)])).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in found) == [
        (0, 0, 0), (1, 1, 1), (1, 1, 1), (2, 2, 0), (2, 2, 0)]


def test_one_near_duplicate_stays(spark):
    base = prose(5, 300)
    docs = documents(spark, [(3, base), (2, base + " end"), (7, "start " + base), (9, prose(6, 300))])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 9]


def test_components_of_paths_stars_and_loops(spark):
    path = [(k, k + 1) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 150)]
    edges = spark.createDataFrame(path + star + [(5, 4), (300, 300), (202, 201)], "a long, b long")
    found = {r.id: r.component for r in components(edges).collect()}
    expected = {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 150)} | {201: 201, 202: 201}
    assert found == expected


def test_near_copies_are_dropped_by_row(spark):
    base = prose(5, 300)
    docs = documents(spark, [(1, base), (5, base + " more"), (5, "another text"), (None, base + " end"), (None, "x"), (3, None)])
    left = sorted((str(r.doc_id), str(r.text)) for r in drop_near_duplicates(docs).collect())
    assert left == sorted([("1", base), ("5", "another text"), ("None", "x"), ("3", "None")])
