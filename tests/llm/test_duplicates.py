"""Repeated passages and near duplicates against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ridegrid.llm.components import smallest_reachable
from ridegrid.llm.neardups import near_duplicates
from ridegrid.llm.repeats import remove_repeats

# "key", "phrase" and "node" are also names that the operators use inside.
COLUMNS = "doc_id bigint, text string, key string, phrase int, node int"


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]

    def prose(n):
        return [rng.choice(words) for _ in range(n)]

    shared, base = prose(60), prose(150)
    texts = {
        0: " ".join(prose(40) + shared + prose(30)),
        1: None,
        2: "",
        3: " \n\t ",
        4: " ".join(prose(20)) + "\n" + "\t".join(shared) + " " + " ".join(prose(10)),
        5: " ".join(shared[5:54]),  # one word short of a window
        6: "one two",
        7: "ONE two",
        8: "é x " * 70,  # repeats itself, and holds a blank that separates no words
        9: " ".join(prose(30_000)),
    }
    for i in range(40):
        copy = list(base)
        for at in rng.sample(range(150), rng.randrange(4)):
            copy[at] = "changed"
        texts[10 + i] = " ".join(copy)
    texts[60] = texts[9]
    return texts


def table(spark, texts):
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in texts.items()], COLUMNS).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(spark):
    texts = made_up_texts()
    first, want = {}, {}
    for i in sorted(texts):
        words = words_of(texts[i])
        runs = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, run in enumerate(runs) if first.get(run, i) < i for j in range(50)}
        for run in runs:
            first.setdefault(run, i)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    result = remove_repeats(table(spark, texts))
    assert result.columns == ["doc_id", "text", "key", "phrase", "node", "_n_words", "_n_removed"]
    assert {r.doc_id: (r._n_words, r._n_removed, r.text) for r in result.collect()} == want


def test_untouched_texts_can_keep_their_blanks(spark):
    rows = remove_repeats(table(spark, {1: "a \n b", 2: None}), keep_blanks=True).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "a \n b", 2: None}


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, shingle, percent):
    texts = made_up_texts()
    sets = {}
    for i, text in texts.items():
        words = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + shingle]) for k in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in texts):
            break
    rows = near_duplicates(table(spark, texts), shingle=shingle, percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in texts}


def test_large_group_of_near_copies_stays_one_group(spark):
    """More near copies than a small node holds, some of them linked to no other."""
    rng = random.Random(1)
    base = [f"b{i}" for i in range(120)]
    texts = {0: " ".join(base)}
    for i in range(1, 120):
        copy = list(base)
        for at in rng.sample(range(120), 1 if i % 3 else 25):
            copy[at] = f"x{i}"
        texts[i] = " ".join(copy)
    rows = near_duplicates(table(spark, texts), shingle=3, percent=85).collect()
    assert {r.id: r.component_id for r in rows} == {i: 0 if i % 3 or not i else i for i in texts}


def test_pairs_among_many_texts_of_one_template_are_found(spark):
    """Each text is similar enough to one other, and nearly so to all the rest."""
    texts = {}
    for i in range(2400):
        words = [f"t{k}" for k in range(85)] + [f"p{i // 2}-{k}" for k in range(4)] + [f"o{i}-{k}" for k in range(11)]
        texts[i] = " ".join(words)
    rows = near_duplicates(table(spark, texts), shingle=1, percent=80).collect()
    assert {r.id: r.component_id for r in rows} == {i: i - i % 2 for i in texts}


def test_empty_tables(spark):
    empty = table(spark, {1: "x"}).limit(0)
    assert remove_repeats(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def test_smallest_reachable_follows_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (2, 1)]
    found = smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint"))
    want = {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100}
    assert {r.id: r.label for r in found.collect()} == want
    assert found.groupBy("id").count().where(F.col("count") > 1).isEmpty()
