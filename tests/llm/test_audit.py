"""Filter interactions, main text of pages and periodic runs against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from ridegrid.llm.audit import audit_filters
from ridegrid.llm.extraction import extract_text, main_text
from ridegrid.llm.periodicity import collapse_runs, find_runs, most_repeated


def fails(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)),
        is_copy,
    )
    return "".join(letter for letter, failed in zip("ABCDE", tests) if failed)


def test_every_order_of_filters_matches_filtering_in_turn(spark):
    rng = random.Random(3)
    texts = ["", None, "\xa0", "WHO ARE YOU", " ".join(f"w{i}" for i in range(60)), "same " * 80, "a|b", " ".join(f"W{i}#" for i in range(60))]
    rows = [(i, rng.choice(texts), rng.choice(["web", "books", None])) for i in range(60)]
    rows += [rows[7], (None, texts[4], "web"), (3, "other text", "web")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)] + [(4, 1, 0), (None, 1, 1)]
    # "hash", "part" and "failed" are also names that the operator uses inside.
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id bigint, text string, source string, hash string, part int, failed int")
    got = audit_filters(docs.repartition(5), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))

    first, marks = {}, {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, good, toxic in labels:
        if i is not None:
            marks[i] = (marks.get(i, (0, 0))[0] or int(good == 1), marks.get(i, (0, 0))[1] or toxic)
    judged = [(part or "", fails(text or "", i is not None and first[text or ""] < i), *marks.get(i, (0, 0))) for i, text, part in rows]
    want, removals = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left, gone = judged, []
        for step, letter in enumerate(order, 1):
            out = [r for r in left if letter in r[1]]
            left = [r for r in left if letter not in r[1]]
            for part in {r[0] for r in judged}:
                own = [r for r in out if r[0] == part]
                removals[part, letter] += len(own)
                want[part, order, step] = (
                    sum(r[0] == part for r in left),
                    len(own),
                    sum(r[0] == part and letter in r[1] for r in gone),
                    sum(r[0] == part and r[1] == letter for r in judged),
                    sum(r[2] for r in own),
                    sum(r[3] for r in own),
                )
            gone = gone + out
    want = Counter((part, order, step, *values, removals[part, order[step - 1]]) for (part, order, step), values in want.items())
    assert Counter(map(tuple, got.collect())) == want


def test_an_audit_of_nothing_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


MENU = "<nav><ul>" + "".join(f'<li><a href="/{i}">Part {i}</a>' for i in range(9)) + "</ul></nav>"
PAGES = {
    # Paragraphs and bold text that are never closed, references, breaks and a script that holds a tag.
    "<html><head><title>T</title><script>var t='</p>';</script></head><body>" + MENU + '<div class="ad">Buy now, it is cheap.</div><article><h1>A &amp; B</h1>'
    "<p><b>First  line.<br><p>Sec<i>ond</i>&nbsp;one\n.</p><!-- no > text --></article><footer>&copy; Me</footer></body></html>": "A & B First line. Second one .",
    # No element names the article: density tells it from menu and notes, and keeps its title and both sections.
    "<body><div>" + "".join(f'<div><a href="/{i}">Section number {i}</a></div>' for i in range(20)) + "</div><h1>The long title of it all</h1>"
    "<div><p>" + "Prose of the first section. " * 9 + "</p><p>" + "More of it follows here. " * 9 + "</p></div>"
    "<div><p>" + "Another section of the text. " * 4 + "</p><p>" + "It has two parts. " * 5 + "</p></div><div><a href=x>Next page</a></div></body>": "The long title of it all "
    + "Prose of the first section. " * 9 + "More of it follows here. " * 9 + "Another section of the text. " * 4 + ("It has two parts. " * 5).strip(),
    "<article><header><h2>Inside</h2></header><p>Text of the article.<section id=comments><p>Reader says: nice!</p></section></article>": "Inside Text of the article.",
    "just text, a < b and no tags": "just text, a < b and no tags",
    "<div>cut off <b": "cut off",
    "<p>one<script>never closed": "one",
    "<li>First point<ul><li>its first part<li>its second</ul><li>Second point": "First point its first part its second Second point",
    "</p></div>stray<wbr>ends</b>": "strayends",
    " \n ": "",
    "": "",
}


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_main_text_of_made_up_pages(number):
    html, text = list(PAGES.items())[number]
    assert main_text(html) == text


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, "<p>x</p>", "old", 5), (1, "<p>x</p>", "old", 5), (None, None, None, None), (2, "<div>" * 20_000 + "deep", "", 1)]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, html string, text string, _html_ int"))
    assert sorted(map(str, got.collect())) == sorted(
        ["Row(page_id=1, _html_=5, text='x')"] * 2 + ["Row(page_id=None, _html_=None, text='')", "Row(page_id=2, _html_=1, text='deep')"]
    )
    assert extract_text(spark.createDataFrame([], "html string")).collect() == []


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                start = i - period if start is None else start
            elif start is not None:
                run, start = (start, i - start, period), None
                inside = any(period % q == 0 and s <= run[0] and run[0] + run[1] <= s + n for s, n, q in found)
                if run[1] >= max(6, 4 * period) and not inside:
                    found.append(run)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng: random.Random) -> list[str]:
    words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randint(0, 40), rng.randint(1, 8)
        for i in range(start + period, min(len(words), start + rng.randint(2, 7) * period)):
            words[i] = words[i - period]
    return words


def test_runs_match_trying_every_period():
    rng = random.Random(11)
    texts = [periodic_words(rng) for _ in range(1500)]
    assert sum(len(plain_runs(t)) for t in texts) > 500
    for words in texts:
        assert find_runs([ord(w) for w in words]) == plain_runs(words)


def test_collapsed_texts(spark):
    rng = random.Random(12)
    texts = [" \t".join(periodic_words(rng)) for _ in range(300)] + [None, "", " \n", "é\xa0x " * 9, "one two " * 20_000, " ".join(f"w{i}" for i in range(50_000))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(None, "a " * 6, None)], "doc_id bigint, text string, _text string")
    for r in collapse_runs(docs).withColumn("best", most_repeated("_runs")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "" if r.doc_id is not None else "a " * 6)
        runs = plain_runs(words) if len(words) < 1000 else [(0, 40_000, 2)] if len(words) == 40_000 else []
        assert [tuple(x) for x in r["_runs"]] == runs and r["_n_words"] == len(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert (r.best and tuple(r.best)) == (max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2])) if runs else None)
