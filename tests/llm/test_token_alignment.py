"""Token alignment against a brute-force version, on small rows that the test makes up."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfcast.llm.piece_encoding import read_tokenizer
from shelfcast.llm.token_alignment import align_tokens, merge_path, overlaps, read_model, score_links

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def made_up_texts() -> list[str | None]:
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdeéßtion", k=pick.randint(1, 9)))
    texts = [pick.choice([" ", "\n", "  ", ". "]).join(word() for _ in range(pick.choice([1, 20, 200]))) for _ in range(40)]
    return [*texts, None, "", " ", "\n", " \n\t x ", "a▁b", "<|endoftext|> <s> </s> <unk> <0x0A>", "nul\0 byte", "     x", "x　 y  z",
            "};\r\n\r\n  return;\r\n", "😀 日本語 텍스트", "１２ ﬁ ①", texts[0], "word " * 30_000]


@pytest.fixture(scope="module")
def expected():
    bpe = Tokenizer.from_str(read_tokenizer(FILES[0]))
    bpe.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    rows, corpus = [], Counter()
    for text in made_up_texts():
        a, b = ([], []) if not text else (bpe.encode(" " + text).ids, sp.encode(text))
        a_bytes = [bytes(letters[c] for c in bpe.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_at, b_at = ([0, *np.cumsum([len(x) for x in side]).tolist()] for side in (a_bytes, b_bytes))
        cuts = sorted(set(a_at) & set(b_at))
        groups = [(",".join(str(i) for i, e in zip(a, a_at[1:]) if x < e <= y), ",".join(str(i) for i, e in zip(b, b_at[1:]) if x < e <= y)) for x, y in zip(cuts, cuts[1:])] if len(a) < 1000 else None
        links, k = [], 0
        for i in range(len(a)):
            while b_at[k + 1] <= a_at[i]:
                k += 1
            m = k
            while m < len(b) and b_at[m] < a_at[i + 1]:
                links.append((a[i], b[m]))
                m += 1
        corpus.update(set(links))
        rows.append((len(a), len(b), len(cuts) - 1, links, groups))
    highest = defaultdict(int)
    for (i, _), n in corpus.items():
        highest[i] = max(highest[i], n)
    return [(na, nb, ng, len(links), sum(corpus[x] == highest[x[0]] for x in links), sum(corpus[x] for x in links), groups) for na, nb, ng, links, groups in rows]


@pytest.mark.parametrize("frequent", [1 << 20, 30, 0])
def test_alignment_matches_brute_force(spark, expected, frequent):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made_up_texts())], "doc_id long, text string, row int").repartition(3)
    found = score_links(align_tokens(docs, read_tokenizer(FILES[0]), read_model(FILES[1])), 32_000, frequent).collect()
    assert len(found) == len(expected)
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links) for r in found} == {i: e[:4] for i, e in enumerate(expected)}
    for r in found:
        *numbers, groups = expected[r.doc_id]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum] == numbers
        assert groups is None or r.groups == ";".join("|".join(g) for g in groups)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_tokens(docs, read_tokenizer(FILES[0]), read_model(FILES[1])), 32_000).count() == 0


def test_merge_path_finds_every_diagonal():
    pick = np.random.default_rng(2)
    a, b = (np.r_[np.unique(pick.integers(1, 5000, n)), 5000] for n in (700, 1100))
    merged = sorted([(x, 0) for x in a.tolist()] + [(x, 1) for x in b.tolist()])
    diagonals = np.arange(len(merged) + 1)
    assert merge_path(a, b, diagonals).tolist() == [0, *np.cumsum([side == 0 for _, side in merged]).tolist()]
    left, right, a_close, b_close = (np.concatenate(x) for x in zip(*overlaps(a, b)))
    assert a[a_close - 1].tolist() == b[b_close - 1].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    begin_a, begin_b = np.r_[0, a], np.r_[0, b]
    assert len(left) == sum((np.minimum(e, b) > np.maximum(s, begin_b[:-1])).sum() for s, e in zip(begin_a[:-1], a))
    assert (np.minimum(a[left], b[right]) > np.maximum(begin_a[left], begin_b[right])).all()
