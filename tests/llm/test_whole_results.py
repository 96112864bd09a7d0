"""Credentials, packing, sharding, code search and the whole pipeline against plain versions.

All texts, and the credentials in them, are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from factorflow.llm import hamming, packing, secrets, sharding

PATTERNS = [("assign", re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
            ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def test_credentials_equal_plain_matches(spark):
    pick = random.Random(8)
    bits = ["password=", "Token : '", "api_key=", "API-KEY:", "secret", "=", " ", "\n", "é", "AKIA", "ABCDEFGH1234", "deadbeef", "0123456789abcdef", "hunter2", '"', "x"]
    texts = ["".join(pick.choice(bits) for _ in range(pick.randint(0, 40))) for _ in range(500)]
    got = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), rank, m.end()) for rank, (_, p, group, least) in enumerate(PATTERNS) for m in p.finditer(text) if len(m.group(group)) >= least)
        names = [f"{PATTERNS[rank][0]}:{start}:{end}" for start, rank, end in spans]
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("mixed")] == names
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(n.startswith(k) for n in names) for k in ("assign", "access", "hex"))


def test_packed_pieces_hold_all_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = {i: "some words of a text " * n for i, n in enumerate([0, 1, 7, 100, 409, 410, 900, 2000])}
    rows = packing.pack_documents(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), path).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in docs.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at:at + r.length].tobytes())) and (n == 0 or r.length == 2048)
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_shards_are_balanced_and_whole(spark):
    pick = random.Random(9)
    texts = {i: "x" * pick.randint(0, 400) for i in range(4000)}
    rows = sharding.shard_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in held) for held in shards.values()]
    assert sorted(shards) == list(range(8)) and max(sizes) - min(sizes) <= 8 * 401
    assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in shards.values())


def test_code_search_over_blocks_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(hamming, "INDEX_ROWS", 60)
    monkeypatch.setattr(hamming, "QUERY_ROWS", 7)
    draw = np.random.default_rng(10)
    vectors = {i: draw.standard_normal(40 if i % 3 else 10).round(3).tolist() for i in range(300)}
    table = spark.createDataFrame(list(vectors.items()), "id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in hamming.nearest_codes(table, table.filter("id % 20 = 0 AND size(embedding) = 10"), 5).orderBy("id", "rank").collect():
        got[r.id].append((r.distance, r.neighbour_id))
    signs = {i: np.array(v + [0.0] * (40 - len(v))) > 0 for i, v in vectors.items()}
    wanted = [i for i in vectors if i % 20 == 0 and len(vectors[i]) == 10]
    assert got == {i: sorted((int((signs[i] != signs[j]).sum()), j) for j in vectors if j != i)[:5] for i in wanted} and wanted


def test_pipeline_stages_take_effect(spark, tmp_path):
    pick = random.Random(11)
    words = [f"word{i}" for i in range(400)]
    good = [" ".join(pick.choice(words) for _ in range(80)) for _ in range(120)]
    junk = ["".join(pick.choice("#@!%0123 ") for _ in range(300)) for _ in range(120)]
    texts = good + junk + [good[0].upper(), good[1] + " password=hunter2222"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(240)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    assert len(set(range(120)) - seen["quality"].keys()) <= 2 and len(set(range(120, 240)) & seen["quality"].keys()) <= 2
    assert 0 not in seen["exact_copies"] and 240 in seen["exact_copies"]
    assert "hunter2222" not in " ".join(seen["credentials"].values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == seen["credentials"].keys()
    assert packed.groupBy("sequence_id").agg(F.sum("length")).agg(F.max("sum(length)")).first()[0] <= 2048
