"""Results against plain versions, the tokenizers library, and held-out labels. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from factorflow.llm import bpe, exact_dedup, hamming, language, packing, repeats, sharding, simhash, text_quality
from factorflow.llm.components import connected_components
from factorflow.llm.pieces import PieceCache
from factorflow.llm.tables import read_documents
from tests.util import duck

SYMBOLS = "aAbsSTtdmrevlLlz''''\"  \n\t1½²٣éÉß İΣσς`!?-_.|́  \x85\x1c​中文ไทย😀"


@pytest.fixture(scope="module")
def odd_texts():
    rnd = random.Random(3)
    return ["", " ", "<|endoftext|>", "a<|endoftext|>b <|startoftext|>", "don't I'll 'sure 's ''s", "x" * 3000, "a\0b",
            *("".join(rnd.choice(SYMBOLS) for _ in range(rnd.randint(1, 60))) for _ in range(1500))]


def test_ids_and_decoding_equal_the_tokenizers_library(odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    words, whole = os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "byte_bpe_50k.json")
    encoder, library = bpe.WordEncoder(words), Tokenizer.from_file(words)
    for text, (n, ids, decoded) in zip(odd_texts, bpe.encode_texts(odd_texts, encoder, PieceCache(encoder.shown)), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert (n, ids, decoded) == (len(expected), " ".join(map(str, expected)), library.decode(expected, skip_special_tokens=False))
    encoder, library = packing.ByteEncoder(whole), Tokenizer.from_file(whole)
    for text, ids in zip(odd_texts, packing.token_ids(odd_texts, encoder, PieceCache(encoder.encode)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def cleaned(rows, size=repeats.WINDOW):
    first = {}
    for i, text in rows:
        data = text.encode()
        for p in range(len(data) - size + 1):
            first[data[p:p + size]] = min(i, first.get(data[p:p + size], i))
    for i, text in rows:
        data, gone = text.encode(), bytearray(len(text.encode()))
        for p in range(len(data) - size + 1):
            if first[data[p:p + size]] < i:
                gone[p:p + size] = b"\1" * size
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        yield i, len(data), sum(gone), sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark, monkeypatch):
    rnd = random.Random(1)
    base = ["".join(rnd.choice("abé ") for _ in range(200)) for _ in range(5)]
    cut = lambda b, a: b[a:a + rnd.randint(20, 90)]
    rows = [(i, "".join(cut(rnd.choice(base), rnd.randint(0, 140)) for _ in range(rnd.randint(0, 6)))) for i in range(200)]
    rows += [(900, "x" * 400), (901, "x" * 400), (902, "xy" * 49), (903, base[1]), (903, base[1])]
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 9000)
    monkeypatch.setattr(repeats, "TEXT_BYTES", 5000)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(cleaned(rows))


def test_exact_copies(spark, data_root):
    import duckdb

    docs = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{docs}/documents.parquet'")
    expected = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, docs).collect())) == sorted(expected)
    kept = {r[0] for r in expected if r[3]}
    assert {r.doc_id for r in exact_dedup.drop_copies(read_documents(spark, docs)).collect()} == kept


def test_fingerprints():
    for text in ("", "one", "One two", "a b c d e f a b c a b c"):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_form_the_same_components(spark):
    rnd = random.Random(5)
    values = {rnd.getrandbits(63) for _ in range(60)}
    for v in list(values):
        for _ in range(rnd.randint(0, 6)):
            v ^= 1 << rnd.randint(0, 62)
            v ^= 1 << rnd.randint(0, 62)
            values.add(v)
    values, label = sorted(values), {v: v for v in values}
    for _ in values:
        new = {a: min(label[b] for b in values if (a ^ b).bit_count() <= 2) for a in values}
        if new == label:
            break
        label = new
    found = connected_components(simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))).collect()
    got = {v: v for v in values} | {r.node: r.component for r in found}
    assert got == label


def test_nearest_codes(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 40))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, embedding array<double>")
    got = {}
    for r in hamming.nearest_codes(df, df.filter("id % 20 = 0"), 5).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.distance, r.neighbour_id))
    signs = vectors > 0
    assert got == {i: sorted((int((signs[i] != signs[j]).sum()), j) for j in range(400) if j != i)[:5] for i in range(0, 400, 20)}


def test_packing_is_gapless_and_near_its_bound(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 500)
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    packed = packing.pack_pieces(spark.createDataFrame([(int(n),) for n in lengths], "length bigint"), 100).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 100
    assert packed.sequence_id.nunique() <= packing.lower_bound(lengths, 100) * 1.02


def test_shards_balance_and_number_their_rows(spark, data_root):
    out = sharding.document_shards(spark, os.path.join(data_root, "odd")).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * out["size"].max()
    for _, one in out.groupby("shard"):
        assert sorted(one.slot) == list(range(len(one)))


def test_models_hold_on_documents_they_have_not_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    _, quality = duck(folder, f"SELECT doc_id, quality FROM '{folder}/labels.parquet'")
    truth = dict(quality)
    scored = [r for r in text_quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in scored]) > 0.95
    _, langs = duck(folder, f"SELECT doc_id, lang FROM '{folder}/documents.parquet'")
    truth = dict(langs)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in language.document_languages(spark, folder).collect() if r.held_out]) > 0.95


def test_languages_are_learnt_from_whole_texts(spark):
    own = {"aa": "mira tolu sabe ", "bb": "mirk tolz sabf "}
    opening = "common words open both " * 1000
    docs = spark.createDataFrame([(i, opening + own[lang] * 40, lang) for i, lang in enumerate(["aa", "bb"] * 12)], "doc_id bigint, text string, lang string")
    asked = spark.createDataFrame([(100, own["aa"] * 3), (101, own["bb"] * 3)], "doc_id bigint, text string")
    found = language.identify_languages(asked, language.train(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {100: "aa", 101: "bb"}


def test_every_labelled_text_calibrates_the_language_models(spark, monkeypatch):
    own = {"aa": "mira tolu sabe ", "bb": "mirk tolz sabf "}
    docs = spark.createDataFrame([(i, own["ab"[i % 2] * 2] + f"w{chr(97 + i % 23)}{chr(97 + i % 19)} " * (i % 7), "ab"[i % 2] * 2) for i in range(3000)],
                                 "doc_id bigint, text string, lang string")
    seen = []
    calibrate = language.calibrate
    monkeypatch.setattr(language, "calibrate", lambda models, graded: (seen.extend(texts for _, texts, _ in graded), calibrate(models, graded)))
    models = language.train(docs)
    assert sum(seen) == docs.filter("crc32(cast(doc_id AS string)) % 3 <> 1").count()
    assert np.isfinite(models.limit)


def test_quality_learns_from_a_sample_of_eight_thousand_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(text_quality, "fit", lambda texts, labels: seen.extend((sum(t.n for t in texts), len(labels))))
    ids = spark.range(13_000).withColumnRenamed("id", "doc_id")
    text_quality.train(ids.selectExpr("doc_id", "concat('text ', doc_id) AS text"), ids.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality"))
    assert seen == [8000, 8000]
