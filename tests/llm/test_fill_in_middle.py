"""Fill-in-the-middle texts against the same rules in plain Python, on small rows that the test makes up."""

import hashlib
import re

from pyspark.sql import functions as F

from shelfcast.llm.fill_in_middle import fill_in_middle, restored_text

TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\nb\nc\n", "\n\n\n", "é😀\r\nü\n\nz", "has <P> inside", "x <S>", "$1 \\ <\n<P\nS>", "a\n" * 20_000,
         "x" * 300_000, *(f"line {i}\n" * (i % 9) + "end" for i in range(60))]


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_reordered_and_restored(spark):
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, output string, n int")
    rows = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(i, t) for i, t in enumerate(TEXTS)}
    assert all(r.restored == (TEXTS[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_shares_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc") for i in range(2000)] + [(None, "a\nb")] * 2, "doc_id long, text string")
    forms = dict(fill_in_middle(docs, percent=30, suffix_first_percent=100).groupBy("form").count().collect())
    assert set(forms) == {"plain", "spm"} and 500 < forms["spm"] < 700
    assert fill_in_middle(docs).where("doc_id IS NULL").distinct().count() == 1
    assert fill_in_middle(docs.limit(0)).count() == 0
