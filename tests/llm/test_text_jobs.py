"""Phrase collocations, piece encoding and the filter audit against plain-Python versions.

All texts are made up for the tests. The rows hold nulls, empty and long texts, ties, repeated rows,
and extra columns with clashing names."""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece

from runeframe.llm import filter_audit, phrases, piece_encoding

SCHEMA = "doc_id long, text string, lang string, word string, n long, ids string, part string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", 1, "y", "z") for i, text, lang in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, least):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked), 1)]
    return sorted(out)


def test_collocations(spark, monkeypatch):
    draw = random.Random(5)
    words = ["old", "Mill", "é", "on", "the", "hill", "by", " x", "river"]
    rows = [(i, " ".join(draw.choice(words) + draw.choice(["", "", "", ",", "\n", "\t"]) for _ in range(60)), draw.choice(["en", "de", "und", None])) for i in range(60)]
    rows += [(None, None, "en"), (1, "", None), (2, "the old mill " * 400, "en"), (2, "the old mill " * 400, "en")]
    monkeypatch.setattr(phrases, "LEAST_COUNT", 9)
    docs = documents(spark, rows)
    expected = best_phrases(rows, 9)
    assert len(expected) > 50 and sorted(map(tuple, phrases.collocations(docs).collect())) == expected
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 20)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_finds_all_phrases():
    draw = np.random.default_rng(3)
    listed = np.unique(draw.integers(1, 300, (9000, 2)).astype(np.uint64), axis=0)
    text = draw.integers(1, 350, 20000).astype(np.uint64)
    place, phrase = phrases.Trie(listed).follow(text)
    numbers = {tuple(x): i for i, x in enumerate(listed.tolist())}
    pairs = list(zip(text.tolist(), text[1:].tolist()))
    assert list(zip(place.tolist(), phrase.tolist())) == [(i, numbers[x]) for i, x in enumerate(pairs) if x in numbers]


def test_piece_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "▁", "a", "é", "the", "ing", "𝔸", "日", "'", "12", "==", ",", ".", "́", "<s>", "\x00"]
    texts = [None, "", " ", " " * 40, "\n", "word " * 5000, "x" * 3000] + ["".join(draw.choices(parts, k=draw.randrange(20))) for _ in range(3000)]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(3, " " * 40, None)]
    got = piece_encoding.encode_and_decode(documents(spark, rows), path).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids)
    assert piece_encoding.encode_and_decode(documents(spark, rows).limit(0), path).count() == 0


def test_filter_interactions(spark):
    draw = random.Random(7)
    texts = [None, "", "short", "LOUD " * 120, "a # b " * 60] + [" ".join(str(draw.randrange(k)) for _ in range(120)) + draw.choice(["", " %", " ABC" * 30]) for k in (50, 900, 9000, 9000, 9000)]
    rows = [(draw.choice([None, *range(40)]), draw.choice(texts), draw.choice(["en", "de", None])) for _ in range(80)]
    rows += rows[:5]
    marks = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 40, 2)}
    labels = spark.createDataFrame([(i, *mark, "x") for i, mark in marks.items()], "doc_id long, quality int, toxic int, part string")
    firsts = {}
    for i, text, _ in rows:
        if i is not None:
            firsts[text or ""] = min(firsts.get(text or "", i), i)

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": re.search("[#$%&*|]", text), "E": i is not None and firsts[text] < i}
        return {name for name, failed in tests.items() if failed}

    judged = [(lang or "", fails(i, text or ""), marks.get(i, (0, 0))) for i, text, lang in rows]
    expected, shapley = {}, Counter()
    for part, order in itertools.product({x[0] for x in judged}, map("".join, itertools.permutations("ABCDE"))):
        left = whole = [x for x in judged if x[0] == part]
        for step, name in enumerate(order, 1):
            removed, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
            shapley[part, name] += len(removed)
            expected[part, order, step] = [len(left), len(removed), sum(name in x[1] for x in whole) - len(removed), sum(x[1] == {name} for x in whole),
                                           sum(x[2][0] == 1 for x in removed), sum(x[2][1] == 1 for x in removed)]
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_interactions(documents(spark, rows), labels).collect()}
    assert got == {(part, order, step): [*counts, shapley[part, order[step - 1]]] for (part, order, step), counts in expected.items()}
    assert filter_audit.filter_interactions(documents(spark, rows).limit(0), labels).count() == 0
