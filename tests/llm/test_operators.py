"""Corpus operators against plain-Python versions on small rows, all made up for the tests.

The rows hold nulls, empty and long texts, repeated rows, and extra columns with clashing names."""

import hashlib
import itertools
import os
import random
import re
import zlib
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from runeframe.llm import exact_dedup, fingerprints, jobs, mixing, near_dedup, packing, pii, quality, substrings, transcripts, warc
from runeframe.session import fresh_path, shared_dir

SCHEMA = "doc_id long, text string, source string, digest string, label string, length int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("dan", "fer", "gul", "his", "jor", "kem")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, text, ["a", "b", None][i % 3], "x", "y", 3) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    long = prose(0, 3000)
    near = prose(1, 200).split()
    return [None, "", " \n", "one", "o n e", "one ", long, long, long + " end", " ".join(near), " ".join([*near[:100], "changed", *near[101:]]),
            prose(2, 40), prose(3, 100) + " " + prose(2, 40), "é ü ß " * 30, prose(4, 34)]


def test_exact_duplicates(spark, texts):
    docs = documents(spark, texts)
    key = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(key(text), []).append((-len(text or ""), i))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {i: (min(groups[key(t)])[1], len(groups[key(t)]), min(groups[key(t)])[1] == i, hashlib.sha256(key(t).encode()).hexdigest())
                   for i, t in enumerate(texts)}
    assert exact_dedup.drop_exact_duplicates(docs.union(docs)).count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_texts_under_null_or_repeated_ids_stay(spark):
    rows = [(None, "one"), (None, "two"), (None, "t w o"), (5, "three"), (5, "four"), (5, "fo ur"), (6, "three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {(None, "one"), (None, "t w o"), (5, "three"), (5, "fo ur")} and kept.count() == 4


def test_texts_outside_the_index_form_their_own_groups(spark):
    old = exact_dedup.build_index(exact_dedup.digest_winners(exact_dedup.document_digests(documents(spark, ["seen", "other"]))))
    new = documents(spark, ["x", "y", "new", "n e w", "se en"])
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(new.filter("doc_id > 1"), old).collect()}
    assert got == {2: (3, False), 3: (3, True), 4: (0, False)}


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(exact_dedup.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_near_duplicates(spark, texts):
    shingles = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in ((t or "").split() for t in texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.group_id, r.group_size, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (g, group.count(g), i == g) for i, g in enumerate(group)}
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(group))
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    a, b = np.arange(0, 900), np.arange(100, 1000)
    sign = lambda x: near_dedup.signatures(np.zeros(len(x), np.int64), x.astype(np.uint64), np.ones(len(x)), 1)[0]
    assert abs((sign(a) == sign(b)).mean() - 0.8) < 0.15


def probability_jaccard(a, b):
    return sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys())


def test_signatures_estimate_the_similarity_of_weighted_sets():
    a = dict(enumerate(near_dedup.shingle_weights(np.repeat([1, 2, 9], 100)).tolist()))
    b = dict(enumerate(near_dedup.shingle_weights(np.repeat([9, 1, 1], 90)).tolist(), start=15))
    heavy, light = {i: 8.0 if i < 40 else 1.0 for i in range(200)}, {i: 8.0 if i < 40 else 1.0 for i in range(20, 220)}

    def signature(weights, seed):
        element = np.array(list(weights), np.uint64) + np.uint64(seed * 1000)
        return near_dedup.signatures(np.zeros(len(element), np.int64), element, np.array(list(weights.values())), 1)[0]

    for one, other in ((a, b), (heavy, light)):
        agree = np.mean([(signature(one, k) == signature(other, k)).mean() for k in range(40)])
        assert abs(agree - probability_jaccard(one, other)) < 0.03


def test_stored_tables_have_files_by_their_size(spark, texts):
    """Few documents make few files, however many partitions a shuffle has."""
    docs = documents(spark, texts * 2).coalesce(1)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    folder = Path(shared_dir(spark))
    files = lambda: {path for path in folder.rglob("part-*") if path.is_file()}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for stage in (mixing.mixture_plan, exact_dedup.exact_duplicates, near_dedup.near_duplicates):
            old = files()
            stage(docs)
            assert 0 < len(files() - old) < 40, stage.__name__
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_texts_under_a_repeated_id_are_no_near_duplicates_of_each_other(spark):
    same, other = prose(1, 80), prose(2, 80)
    rows = [(3, same), (5, same), (5, other), (6, same), (7, other), (None, same)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, same), (5, same), (5, other), (7, other), (None, same)], key=str)


def test_mixed_documents_keep_all_their_columns(spark):
    rows = [(i, "a b", "s", i, "x", "y") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy_number long, last_epoch string, planned_id string")
    mixed = mixing.mix_sources(docs)
    assert mixed.schema == docs.schema and set(map(tuple, mixed.collect())) == set(rows)


def test_near_duplicates_with_a_paragraph_repeated_in_one_text(spark):
    texts = []
    for i in range(12):
        text = prose(100 + i, 200)
        texts += [text, " ".join([text] + [prose(200 + i, 40)] * (50 if i % 2 else 200))]
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_near_duplicates_that_share_only_crowded_buckets(spark):
    # 150 pairs at similarity 0.801; texts of different pairs have most of their words in common, at 0.757.
    common = prose(300, 160)
    texts = [" ".join([common, prose(301 + i // 2, 5), prose(1000 + i, 20)]) for i in range(300)]
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(300)}


def test_repeated_passages(spark, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = {}
    for w in words:
        for i in range(len(w) - 34):
            seen[tuple(w[i:i + 35])] = seen.get(tuple(w[i:i + 35]), 0) + 1
    want = {}
    for doc, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    docs = documents(spark, texts)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.cut_repeated_passages(docs).collect()} == want
    assert substrings.cut_repeated_passages(docs.limit(0)).count() == 0


def test_personal_data(spark):
    texts = [None, "", "é a@b.com_foo@x.org", "1.2.3.4.5 300.1.2.3 1.02.003.0255", "4524 1322-6465 2876, 4524132264652877", "+1 (269) 555-3296 4524132264652876",
             "iban GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "my ssn is 123-45-6789", "part 123-45-6789"]
    got = [[(x.kind, x.start, x.end) for x in r.spans] for r in pii.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[], [], [("email", 2, 9), ("email", 9, 19)], [("ip", 0, 7), ("ip", 20, 33)], [("card", 0, 19)],
                   [("phone", 0, 17), ("card", 18, 34)], [("iban", 5, 32)], [("ssn", 10, 21)], []]


def test_personal_data_job(spark, tmp_path):
    documents(spark, ["a@b.com 1.2.3.4", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    digest = hashlib.sha256(b"email:0:7,ip:8:15").hexdigest()
    assert tuple(rows[0]) == (0, 1, 1, 0, 0, digest, "email:0:7,ip:8:15") and tuple(rows[1])[1:5] == (0, 0, 0, 0)


def test_members_of_a_crowded_bucket_do_not_all_meet_its_leaders(spark):
    members = near_dedup.CROWD + 20
    rows = [(band, i, [0, 0, 0, 0], i) for band, size in ((1, members), (2, 10)) for i in range(size)]
    buckets = spark.createDataFrame(rows, "band long, doc_id long, codes array<long>, label long")
    chosen = near_dedup.draw_leaders(buckets, near_dedup.LEADERS, near_dedup.CROWD)
    pairs = near_dedup.leader_pairs(buckets, chosen, 0.8).collect()
    assert pairs and all(p.b < 10 for p in pairs)
    nobody = spark.createDataFrame([], "doc_id long, component long")
    assert {r.doc_id for r in near_dedup.unmet(buckets, chosen, nobody).collect()} == set(range(members))
    closest = near_dedup.closest_pairs(buckets, near_dedup.draw_leaders(buckets, near_dedup.LEADERS), 0.8)
    assert 0 < closest.count() <= members


def test_fingerprints(spark):
    text = prose(5, 800)
    edited = text[:2500] + " other words " + text[2600:]
    near = fingerprints.likeness_of(fingerprints.fingerprint_of(text), fingerprints.fingerprint_of(edited))
    far = fingerprints.likeness_of(fingerprints.fingerprint_of(text), fingerprints.fingerprint_of(prose(6, 800)))
    assert near > 0.8 and far < 0.2
    rows = documents(spark, [None, "", text]).select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert rows[0] == rows[1] and rows[2].f == fingerprints.fingerprint_of(text)


def test_tokens_and_packing(spark, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [*texts, "İx. ab, don't! <|endoftext|> é!.…. 1,2 'll", "a" * 9000]
    pieces = packing.token_pieces(documents(spark, odd), path, 500)
    ids = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4 <= 500
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    tokenizer = Tokenizer.from_file(path)
    assert all(np.frombuffer(ids[i], "<u4").tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(odd))
    placed = packing.pack_sequences(pieces.union(pieces), 500).orderBy("sequence_id", "offset").collect()
    assert len(placed) == 2 * pieces.count()
    for _, rows in itertools.groupby(placed, lambda r: r.sequence_id):
        at = 0
        for r in rows:
            assert r.offset == at
            at += r.length
        assert at <= 500
    assert packing.pack_sequences(pieces.limit(0), 500).count() == 0


def test_token_ids_kept_by_a_worker_are_bounded():
    """The words are made up: 400,000 different ones in 2,000 texts."""
    with open(jobs.tokenizer_path(), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    most = 0
    for first in range(0, 2000, packing.SLICE_TEXTS):
        words.encode([" ".join(f"{200 * text + i:x}" for i in range(200)) for text in range(first, first + packing.SLICE_TEXTS)])
        most = max(most, len(words.known))
    assert most < 350_000


def test_best_fit_and_bound():
    lengths = [60, 60, 60, 40, 40, 40]
    assert len(packing.best_fit(lengths, 100)[2]) == packing.lower_bound(np.array(lengths), 100) == 3
    assert packing.lower_bound(np.array([51] * 4), 100) == 4


def test_mixture(spark):
    docs = spark.createDataFrame([(i, prose(i, 20) if i else None, "big" if i < 300 else "small") for i in range(330)], "doc_id long, text string, source string")
    plan = mixing.mixture_plan(docs, evenness=1.0, most_epochs=3.0).toPandas()
    counts = plan.groupby(["source", "epoch"]).doc_id.nunique().to_dict()
    assert counts["big", 0] == 300 and [counts["small", e] for e in range(3)] == [30, 30, 30]
    mixed = mixing.mix_sources(docs, evenness=1.0, most_epochs=3.0)
    assert mixed.columns == docs.columns and mixed.count() == len(plan)
    assert mixing.mixture_plan(docs.limit(0)).count() == 0


def test_archives_round_trip_and_salvage(spark):
    pages = spark.createDataFrame([(3, "http://a/é x", "long " * 50), (1, None, "long " * 50), (2, "u", None), (4, "u", "short"), (5, "u", "short")],
                                  "page_id long, url string, html string")
    path = fresh_path(spark, "test-archives")
    warc.write_archives(pages.coalesce(1), path, datetime(2026, 1, 1, tzinfo=timezone.utc))
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, path).collect()}
    assert got == {"<urn:page:1>": ("response", None, 250), "<urn:page:3>": ("revisit", "<urn:page:1>", 250), "<urn:page:2>": ("response", None, 0),
                   "<urn:page:4>": ("response", None, 5), "<urn:page:5>": ("response", None, 5)}


@pytest.mark.parametrize("pack", [warc.gzip_member, bytes])
def test_salvage_skips_damaged_records(pack):
    row = lambda i: {"page_id": i, "url": "u", "payload": b"text %d" % i * 50, "payload_bytes": 300, "payload_digest": "d", "refers_to": None}
    parts = [pack(warc.record_bytes(row(i), "2026-01-01T00:00:00Z")) for i in range(4)]
    hurt = bytearray(parts[1])  # a made-up fault in the middle of the second record
    hurt[len(hurt) // 2] ^= 255
    found = list(warc.salvage(b"junk" + parts[0] + bytes(hurt) + parts[2] + parts[3][:-9]))
    assert [r and r["record_id"] for r, _, _ in found] == [None, "<urn:page:0>", None, "<urn:page:2>", None]
    assert found[2][1:] == (4 + len(parts[0]), 4 + len(parts[0]) + len(hurt))


def test_quality_on_held_out_texts(spark):
    texts = [prose(i, 150) if i % 2 else prose(i, 100) + " " + prose(i, 70).upper() + "!!" for i in range(120)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = [r.s for r in docs.orderBy("doc_id").select(quality.quality_score(model, F.col("text")).alias("s")).collect()]
    assert all((score >= 0.5) == (i % 2 == 1) for i, score in enumerate(scores[80:120]))
    assert scores[120] == scores[121]


def test_long_transcripts_are_chained_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(transcripts, "BLOCK_PARTS", 2)
    states = {state: i for i, state in enumerate(transcripts.STATES)}
    lines = ["User: hello there?", "more", "Assistant: yes", "indeed"] * 5  # invented chat
    roles = [states[role, begins] for role in ("user", "assistant") for begins in (True, False)] * 5
    model = transcripts.train_role_model(spark.createDataFrame([("\n".join(lines), roles)] * 20, "text string, states array<int>"))
    parts = spark.createDataFrame([(conv, i, line) for conv in (7, None) for i, line in enumerate(lines)], "conv_id long, part int, text string")
    got = {(r.conv_id, r.part): r.roles for r in transcripts.parse_transcripts(parts, model).collect()}
    assert got == {(conv, i): [transcripts.STATES[state][0]] for conv in (7, None) for i, state in enumerate(roles)}


def test_transcript_parts_are_decoded_as_one(spark):
    states = {state: i for i, state in enumerate(transcripts.STATES)}
    turn = lambda role: [states[role, True], states[role, False]]
    text = "User: hello there?\nmore\nAssistant: yes\nindeed\nHuman: fine\nok"  # invented chat
    roles = [*turn("user"), *turn("assistant"), *turn("user")]
    model = transcripts.train_role_model(spark.createDataFrame([(text, roles)] * 20, "text string, states array<int>"))
    lines = text.split("\n")
    parts = spark.createDataFrame([(7, i, "\n".join(lines[i * 3:i * 3 + 3])) for i in range(2)] + [(8, 0, None)], "conv_id long, part int, text string")
    got = {(r.conv_id, r.part): r for r in transcripts.parse_transcripts(parts, model).collect()}
    assert got[7, 0].roles + got[7, 1].roles == ["user", "user", "assistant", "assistant", "user", "user"]
    assert got[7, 1].rendered == "indeed\n<|user|>\nfine\nok" and len(got[8, 0].roles) == 1


def test_checksum_of_ids_is_unsigned(spark):
    row = spark.createDataFrame([(bytearray(b"\xff\x00\x00\x00"),)], "ids binary").select(F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(b"\xff\x00\x00\x00")


def test_words_in_use_outlive_a_renewal_of_the_cache():
    with open(jobs.tokenizer_path(), encoding="utf-8") as file:
        words = packing.WordIds(file.read(), cached_words=4)
    for text in ("often here", "often some more new words", "often", "Études, été. ΟΔΟΣ often", "often"):
        assert words.encode([text]) == [words.ids(text).tobytes()]
        assert not words.recall({b"often"})
    assert words.recall({b"here"}) == {b"here"}
