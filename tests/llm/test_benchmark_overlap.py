"""Benchmark passages in documents against a brute-force search, on small rows that the test makes up."""

import random
import re

import pytest

from shelfcast.llm.benchmark_overlap import benchmark_overlaps

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    return WORD.findall(bytes(b + 32 if 65 <= b < 91 else b for b in (text or "").encode()))


def made_up() -> tuple[list, list]:
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcé9", k=pick.choice([1, 2, 3, 9, 17])))
    items = [(i, " ".join(word() for _ in range(pick.choice([1, 3, 9, 10, 11, 30])))) for i in range(25)]
    items += [(100, None), (101, " .,"), (102, "na " * 40), (103, items[3][1]), (None, "the quick  brown fox"), (9, items[9][1]), (9, "another text of item nine")]
    docs = [" ".join(word() for _ in range(80)) for _ in range(8)] + [None, "", "...", "na " * 9, "na " * 600, "The-QUICK: brown\nFOX! ends"]
    for _, text in items[:25]:
        piece = text.split()
        docs.append(" ".join([word(), *piece, word()]).upper())
        docs.append(f"{word()}, {'; '.join(piece[2:14])}|{' '.join(piece[-11:])}")
    docs += [items[5][1], items[6][1] + "x", "x" + items[6][1], " ".join(t for _, t in items[:25])]
    return list(enumerate(docs)), items


def brute_force(text: str | None, items: list) -> tuple:
    w = words(text)
    hit, found = [False] * len(w), set()
    for item, test in items:
        t = words(test)
        m = min(10, len(t))
        for window in {tuple(t[i : i + m]) for i in range(len(t) - m + 1)} if m else ():
            for i in range(len(w) - m + 1):
                if tuple(w[i : i + m]) == window:
                    hit[i : i + m] = [True] * m
                    found.add("" if item is None else str(item))
    return len(w), [i for i, h in enumerate(hit) if h], sorted(found)


@pytest.mark.parametrize("block_bytes", [8 << 20, 400])
def test_overlaps_match_brute_force(spark, block_bytes):
    rows, items = made_up()
    rows.append(rows[-1])
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, items string").repartition(3)
    found = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes).collect()
    expected = {i: brute_force(t, items) for i, t in rows}
    assert len(found) == len(rows) and sum(bool(h) for _, h, _ in expected.values()) > 20
    for r in found:
        assert (r.n_words, [k for a, b in r.runs for k in range(a, b)], r["items"]) == expected[r.doc_id]
        assert all(a.end < b.first for a, b in zip(r.runs, r.runs[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [tuple(r)[1:] for r in benchmark_overlaps(docs, items.limit(0)).collect()] == [(2, [], [])] * 2
    assert benchmark_overlaps(docs.limit(0), items).count() == 0
