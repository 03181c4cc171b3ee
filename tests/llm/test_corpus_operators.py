"""Corpus operators against plain Python on small, odd rows that the tests make up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shelfcast.llm.bpe_lexicon import decode_ids, encode_texts
from shelfcast.llm.byte_window_dedup import drop_repeated_bytes, matching_statistics
from shelfcast.llm.huffman_tokens import code_lengths, read_token_files, write_token_files
from shelfcast.llm.language_id import learn_languages, predict_language
from shelfcast.llm.piece_encoding import read_tokenizer
from shelfcast.llm.sequence_packing import pack_documents
from shelfcast.llm.stages import maybe_listed
from shelfcast.llm.stages import stage_path
from shelfcast.llm.vector_links import link_vectors
from shelfcast.llm.warc import read_warc, write_pages
from shelfcast.llm.weighted_fingerprints import fingerprint_documents, xxhash64
from shelfcast.llm.word_window_dedup import drop_repeated_words

SCHEMA = "doc_id long, text string, n_words long, owner string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented words: plain, near-copied, repeated, periodic, spaced oddly, non-ASCII and missing texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeéß", k=pick.randint(2, 6)))
    texts = [" ".join(word() for _ in range(120)) for _ in range(12)]
    shared = " ".join(word() for _ in range(90))
    texts += [t.replace(t.split()[5], "Changed", 1) for t in texts[:4]] + [texts[0], texts[0].upper(), f"start {shared} end", f"{shared}\n"]
    return [*texts, None, "", " \n\t ", "one", "one", "na " * 300, "x" * 2500, "a b  c\r\n　d <|endoftext|>'s 12"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "kept") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(units: list, width: int, counts: Counter) -> list[bool]:
    gone = [False] * len(units)
    for i in range(len(units) - width + 1):
        if counts[tuple(units[i : i + width])] > 1:
            gone[i : i + width] = [True] * width
    return gone


def test_repeated_words_match_brute_force(docs, empty):
    rows = [(r.doc_id, SPACE.findall(r.text or "")) for r in docs.collect()]
    counts = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter((d, len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y)) for d, w in rows for g in [covered(w, 35, counts)])
    found = drop_repeated_words(docs)
    assert Counter(tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept_text").collect()) == expected
    assert "owner" in found.columns and drop_repeated_words(empty).count() == 0


def test_a_passage_in_countless_documents_goes(spark):
    shared = " ".join(f"shared{i}" for i in range(50))
    rows = [(i, " ".join([*(f"a{i}x{j}" for j in range(i % 40)), shared, *(f"b{i}x{j}" for j in range(i % 37))])) for i in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    removed = dict(drop_repeated_words(docs).select("doc_id", "n_removed").collect())
    assert len(removed) == 1100 and set(removed.values()) == {50}


def test_repeated_bytes_match_brute_force(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    counts = Counter(tuple(w[i : i + 400]) for _, w in rows for i in range(len(w) - 399))
    expected = Counter((d, len(w), sum(g), sum(x and not y for x, y in zip(g, [False, *g])), bytes(x for x, y in zip(w, g) if not y))
                       for d, w in rows for g in [covered(w, 400, counts)])
    found = drop_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r[4])) for r in found) == expected
    assert drop_repeated_bytes(empty).count() == 0


def test_matching_statistics_of_a_short_text():
    text = np.frombuffer(b"banana$bandana", np.uint8).astype(np.int16)
    longest = [max(next((k for k in range(14) if text[i : i + k + 1].tolist() != text[j : j + k + 1].tolist() or max(i, j) + k >= 14), 0)
                   for j in range(14) if j != i) for i in range(14)]
    assert matching_statistics(text).tolist() == longest


def test_vectors_match_brute_force(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(20, 8))
    rows = [(i, (base[i % 20] + pick.normal(size=8) * 0.12).tolist()) for i in range(120)]
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] + [1.0] * 7), (204, rows[0][1]), (205, [None] + [1.0] * 7)]
    found = {r.vec_id: tuple(r)[1:] for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    good = [*rows, odd[4]]
    units = np.array([v for _, v in good]) / np.linalg.norm([v for _, v in good], axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    label = np.arange(len(good))
    for _ in good:
        label = np.array([label[n].min() for n in near])
    expected = {good[i][0]: (int(near[i].sum()) - 1, good[label[i]][0], bool(label[i] == i)) for i in range(len(good))}
    expected |= {i: (0, i, True) for i in (200, 201, 202, 203, 205)}
    assert found == expected


def reference_ids(file: str, texts: list[str | None]) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_str(read_tokenizer(file)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoding_and_decoding_round_trip(docs, empty):
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    rows = decode_ids(encode_texts(docs.withColumnRenamed("owner", "decoded"), tokenizer, 40), tokenizer).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = dict(zip(texts, reference_ids("byte_bpe_50k.json", list(texts.values()))))
    assert all(r.ids == expected[r.doc_id] and r.decoded == (texts[r.doc_id] or "") for r in rows) and len(rows) == docs.count()
    assert encode_texts(empty, tokenizer).count() == 0


def test_token_files_and_packing(spark, docs, empty):
    texts = sorted((r.doc_id, r.text) for r in docs.collect())
    path = stage_path(spark, "token-files")
    write_token_files(docs, path, read_tokenizer("word_bpe_49k.json"))
    place = 0
    for row, ids in zip(sorted(read_token_files(spark, path).collect()), reference_ids("word_bpe_49k.json", [t for _, t in texts])):
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, np.uint32).tolist()) == (place, len(ids) + 1, [*ids, 2])
        place += len(ids) + 1
    pieces = pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), 64).collect()
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and len(p.ids) == 4 * p.length
        filled[p.sequence_id] += p.length
    assert all(n == 64 for s, n in filled.items() if s != max(filled))
    assert sum(filled.values()) == sum(len(i) + 1 for i in reference_ids("byte_bpe_50k.json", [t for _, t in texts]))
    assert pack_documents(empty, read_tokenizer("byte_bpe_50k.json")).count() == 0


def test_token_files_hold_the_ids_in_order(spark):
    rows = [(i, f"word{i} " * (i * 37 % 400)) for i in range(400)]
    path = stage_path(spark, "token-order")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(7, "text"), path, read_tokenizer("word_bpe_49k.json"))
    files = spark.read.parquet(f"{path}/ids").selectExpr("_metadata.file_name AS file", "start", "docs.id AS ids").collect()
    by_file = {name: [r for r in files if r.file == name] for name in sorted({r.file for r in files})}
    assert len(by_file) > 3 and [i for found in by_file.values() for r in found for i in r.ids] == list(range(400))


def test_too_many_ids_for_the_code_are_refused():
    with pytest.raises(ValueError):
        code_lengths(np.ones(70_000, np.int64))


def test_code_lengths_fill_the_code_and_keep_the_limit():
    lengths = code_lengths(np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89]), 5)
    assert lengths.max() == 5 and (0.5**lengths).sum() == 1 and (np.diff(lengths) <= 0).all()


def test_archives_round_trip_and_filter(spark):
    rows = [(3, "http://a/ü", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "https://b", ""), (6, "x\ny", "z" * 9000)]
    path = stage_path(spark, "archives")
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in read_warc(spark, path).collect()}
    page = "<urn:page:{}>".format
    assert found == {page(1): ("response", None, 9), page(3): ("revisit", page(1), 9), page(2): ("response", None, 0),
                     page(5): ("revisit", page(2), 0), page(6): ("response", None, 9000)}
    assert [r.record_id for r in read_warc(spark, path).where("record_type = 'revisit' AND target_uri LIKE 'https:%'").collect()] == [page(5)]


def test_fingerprints_estimate_likeness(docs):
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert rows[0].fingerprint == rows[16].fingerprint != rows[1].fingerprint
    assert rows[20].fingerprint == "" and rows[0].n_chars == len(made_up_texts()[0])
    assert 0.1 < np.mean([rows[i].near_edited for i in range(12)]) < 0.6 and np.mean([rows[i].near_next for i in range(11)]) < 0.1


def test_fingerprints_measure_likeness_closely(spark):
    pick = random.Random(7)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(60)) for _ in range(200)]  # made up for the test
    found = dict(fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "near_edited").collect())
    errors = []
    for i, text in enumerate(texts):
        half = len(text) // 2
        own, edited = ({w: n * len(w) ** 2 for w, n in Counter(t.split()).items()} for t in (text, text[: len(text) - half] + texts[i - 1][:half]))
        both = own.keys() | edited.keys()
        errors.append(found[i] - sum(min(own.get(w, 0), edited.get(w, 0)) for w in both) / sum(max(own.get(w, 0), edited.get(w, 0)) for w in both))
    assert np.sqrt(np.mean(np.square(errors))) < 0.055 and abs(np.mean(errors)) < 0.01


def test_languages_are_told_apart(spark):
    said = {"en": "the house and the garden are with this man", "de": "das Haus und der Garten sind nicht bei dem Mann"}
    labelled = spark.createDataFrame([(t, k) for k, t in said.items()] * 5 + [(None, "en"), ("what", None)], "text string, lang string")
    asked = spark.createDataFrame([(1, "the garden and this house", "x"), (2, "der Mann und das Haus", "x"), (3, None, "x"), (4, "12 !", "x")], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(asked, labelled).collect()}
    assert found[1][0] == "en" and found[2][0] == "de" and found[3] == found[4] == ("und", 0.0)
    assert predict_language(asked, labelled.where("lang IS NULL")).where("lang_pred = 'und'").count() == 4


def test_rare_languages_are_learnt(spark):
    rows = [(f"the house and garden {i}", "en") for i in range(3000)] + [("das Haus und der Garten", "de")]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        languages, _ = learn_languages(spark.createDataFrame(rows, "text string, lang string"), f.read(), 20)
    assert languages == ["de", "en"]


def test_only_rows_that_may_be_listed_are_shuffled(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    listed = spark.createDataFrame([(None,), (7,), (19_999,)], "id long")
    marked = maybe_listed(rows, listed, "id")
    maybe = {r.id for r in marked.where("maybe").collect()}
    assert {None, 7, 19_999} <= maybe and len(maybe) < 20
    assert marked.count() == 20_000 and maybe_listed(rows, listed.limit(0), "id").where("maybe").count() == 0


def test_words_are_hashed_as_spark_hashes_them(spark):
    texts = ["a", "word", "seven77", "exactly8", "thirteenchars", "häuser", "x" * 31, "y" * 32, "z" * 77]
    found = [xxhash64(np.frombuffer(t.encode(), np.uint8)[None], np.array([42], np.uint64)).view(np.int64)[0] for t in texts]
    assert found == [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("xxhash64(text)").collect()]


def test_fingerprints_shuffle_each_text_once(docs):
    """Signatures are drawn and compared where the texts lie; nothing is dealt out after them."""
    plan = fingerprint_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan[:plan.index("MapInArrow")]
