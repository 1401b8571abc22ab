"""Text and vector operators against brute force, exact round trips and held-out texts.

All texts, labels and edits are made up for the tests.
"""

from __future__ import annotations

import gzip
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridewise.llm import archive, language, mixing, near_dup, ngram, packing, quality, rules, token_trees, top_k

ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "a b c d e", "\x0bx\x0cy", "é ü ß 漢字 🙂", "word " * 30_000]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts, **extra):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    return docs.withColumns({k: F.lit(v) for k, v in extra.items()})


def sentence(rng, n, stems="ka lo mi ne pu ra si to".split()):
    return " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(n))


def shingles(text):
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(text or "")]
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def linked_groups(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_brute_force(spark, percent):
    rng = random.Random(1)
    texts = list(ODD_TEXTS) + ["TWO WORDS"]
    for _ in range(12):
        base = sentence(rng, 120).split()
        for _ in range(rng.randint(1, 60)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = linked_groups(sets, percent)
    docs = frame(spark, texts, component_id=7, kept="x")
    found = {r["doc_id"]: r for r in near_dup.near_duplicates(docs.union(docs.limit(5)), percent).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_in_a_large_family_of_texts(spark):
    """1,100 texts from one template: some linked, some in small groups, most not alike enough."""
    rng = random.Random(3)
    base, texts = sentence(rng, 120).split(), []
    for i in range(900):
        copy = list(base)
        for place in rng.sample(range(len(copy)), rng.choice([1, 2, 3, 4])):
            copy[place] = f"own{i}x{place}"
        texts.append(" ".join(copy))
    for text in rng.sample(texts, 200):
        texts.append(text + " and more" * rng.randint(1, 9))
    found = near_dup.near_duplicates(frame(spark, texts)).select("doc_id", "component_id").collect()
    assert [c for _, c in sorted(found)] == linked_groups([shingles(t) for t in texts], 85)


def test_pairs_by_rare_shingles_grow_with_the_rows(spark):
    """Texts that share a template but are not alike enough meet nowhere; linked ones do."""
    def family(n):
        common = np.arange(1, 78, dtype=np.uint64)
        own = [np.arange(1000 + 23 * i, 1023 + 23 * i, dtype=np.uint64) for i in range(n)]
        rows = [(i, i, np.concatenate([common, o]).tobytes()) for i, o in enumerate(own)]
        near = np.concatenate([common, own[0][:20]]).tobytes()
        return spark.createDataFrame(rows + [(n, n, near)], "id long, component long, shingles binary")
    assert [tuple(r) for r in near_dup.sharing_rare_shingles(family(600), 85).collect()] == [(0, 600)]


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    stems = {"north": "ka lo mi ne pu ra".split(), "south": "eth orn ing ast ell und".split()}
    rows = [(sentence(rng, rng.randint(1, 40), stems[lang]), lang) for lang in stems for _ in range(200)]
    model = language.fit_language_model(spark.createDataFrame(rows + [(None, "north"), ("ka", None)], "text string, lang string"))
    tests = [(sentence(rng, 8, stems[lang]), lang) for lang in stems for _ in range(50)]
    tests += [(t, "und") for t in (None, "", "12 34 !?")]
    docs = spark.createDataFrame(tests, "text string, want string").withColumn("score", F.lit("clash"))
    found = language.predict_language(docs, model).collect()
    assert all(r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1 for r in found) and len(found) == len(tests)
    untaught = language.fit_language_model(docs.select("text", F.lit("x").alias("lang")).limit(0))
    assert {r["lang_pred"] for r in language.predict_language(docs, untaught).collect()} == {"und"}


def test_code_lengths_are_probabilities():
    counts = np.random.default_rng(0).integers(0, 3, (6, 6, 6)).astype(float)
    single = language._refined(counts.sum((0, 1)), np.full(6, 1 / 6))
    double = language._refined(counts.sum(0), single)
    assert np.allclose(language._refined(counts, double).sum(-1), 1)


def test_quality_rules_separate_unseen_texts(spark):
    rng = random.Random(3)
    good = [sentence(rng, rng.randint(20, 200)) for _ in range(300)]
    bad = [" ".join(w + "$$$" for w in sentence(rng, rng.randint(20, 200)).split()) for _ in range(100)]
    rows = [(i, t, int(t in good)) for i, t in enumerate(good + bad)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality_rules(labelled, labelled.filter("doc_id % 2 = 0"))
    found = quality.score_quality(labelled.filter("doc_id % 2 = 1"), model).collect()
    assert model.rules and all(r["predicted"] == r["label"] for r in found)
    odd = quality.score_quality(frame(spark, ODD_TEXTS, stats=1), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.fit_quality_rules(labelled, labelled.limit(0)).rules == []


def test_certified_rules(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [sentence(rng, 60), sentence(rng, 5) + "\nsame line\n same line\nsame line\n" + "x y z " * 9]
    for r in rules.text_counts(frame(spark, texts, n_words="clash")).collect():
        text = texts[r["doc_id"]] or ""
        found = WORDS.findall(text)
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r["n_words"], r["n_repeat_words"]) == (len(found), len(again))
        assert (r["n_dup_lines"], r["word_chars"]) == (len(lines) - len(set(lines)), sum(map(len, found)))
    from math import comb
    row = spark.range(1).select(rules.binomial_cdf(F.lit(7), F.lit(900), 0.02)).first()[0]
    assert row == pytest.approx(sum(comb(900, i) * 0.02**i * 0.98 ** (900 - i) for i in range(8)), rel=1e-9)
    good = spark.range(5000).select(F.lit(300).alias("n_words"), F.lit(1000).alias("word_chars"), F.lit(10).alias("n_lines"),
                                    (F.col("id") % 50).alias("n_symbols"), F.lit(0).alias("n_shouts"),
                                    F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"))
    cut = rules.certified_cutoffs(good).first()
    assert cut["cut_symbols"] == 0.05 and cut["cut_shouts"] == 0.02
    assert rules.certified_cutoffs(good.limit(100)).first()["cut_symbols"] is None


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [sentence(rng, rng.randint(1, 300)) for _ in range(400)]
    docs = frame(spark, texts, size="clash")
    docs = docs.union(docs.limit(3))
    found = mixing.words_taken(mixing.mix_sources(docs)).toPandas()
    assert len(found) == len(texts) + 3 and (found["taken"] <= 3 * found["size"]).all()
    total = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert total["target"].sum() == pytest.approx(found["size"].sum())
    assert (abs(total["taken"] - total["target"]) < 0.02 * total["target"] + 50).all()
    assert mixing.words_taken(mixing.mix_sources(docs.limit(0))).count() == 0
    assert mixing.words_taken(mixing.mix_sources(docs.filter("doc_id < 3"))).count() >= 3


def test_small_sources_get_all_their_turns(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 1 + i % 3), f"small {i}") for i in range(300)]
    rows += [(i, sentence(rng, 400), f"large {i % 2}") for i in range(300, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.words_taken(mixing.mix_sources(docs)).filter("source like 'small%'").toPandas()
    assert len(found) == 300 and (found["taken"] == 3 * found["size"]).all()


@pytest.mark.parametrize("slots", [1, 2, 3, 20_000, 5_000_000])
def test_slots_visit_every_place_evenly(slots):
    places = np.arange(slots) * mixing.even_step(slots) % slots
    assert (np.bincount(places, minlength=slots) == 1).all()
    for first in range(0, slots, -(-slots // 20)):
        stretch = np.sort(places[first:first + 1000])
        assert np.diff(stretch, append=stretch[0] + slots).max() <= 4 * slots / len(stretch)


def test_excess_of_small_sources_is_shared(spark):
    sizes = spark.createDataFrame([("=a", "a", 10), ("=b", "b", 1000), ("=c", "c", 1000)], "key string, source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 1980 * 2 / 5, "c": 1980 * 3 / 5})


def test_packing_places_every_id_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    texts = ODD_TEXTS + ["It's 12 DON'T!?", "á Å"] + [sentence(rng, rng.randint(1, 1500)) for _ in range(60)]
    exact = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(frame(spark, texts, length="clash")).toPandas().sort_values(["doc_id", "start"])
    for doc, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["value"]), "<u4").tolist()
        assert ids == [*exact.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 2048 and sum(2048 - n for n in filled if n & (n - 1)) < 0.01 * filled.sum()
    sums = packing.pack(frame(spark, texts), carry=F.crc32).toPandas().set_index(["doc_id", "start"])["value"]
    assert all(sums[r.doc_id, r.start] == zlib.crc32(r.value) for r in pieces.itertuples())
    assert packing.pack(frame(spark, texts).limit(0)).count() == 0


def test_special_tokens_do_not_leak_into_remembered_words():
    texts = ["a <|endoftext|> b", "a <|EndOfText|> b", "<|endoftext|>", "a b"]
    encoder = packing.WordEncoder(packing.default_tokenizer())
    found = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert found == [encoder.whole_texts.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(found[0]) == 3 < len(found[1])


def test_places_of_very_many_slots(spark):
    slots = 12_000_000_017
    step = mixing.even_step(slots)
    ids = [0, 1, 5_000_000_000, slots - 1]
    found = spark.createDataFrame([(i,) for i in ids], "id long").select(mixing.spread(F.col("id"), slots).alias("at"))
    assert [r["at"] for r in found.collect()] == [i * step % slots for i in ids]


def test_fullest_window():
    assert packing.fullest({1500: 5, 300: 2, 248: 1}) == {1500: 1, 300: 1, 248: 1}
    rng = random.Random(7)
    counts = Counter(rng.randint(1, 40) for _ in range(12))
    chosen = packing.fullest(counts, 64)
    sums = {max(counts)}
    for n in (counts - Counter([max(counts)])).elements():
        sums |= {s + n for s in sums if s + n <= 64}
    assert sum(k * n for k, n in chosen.items()) == max(sums) and all(n <= counts[k] for k, n in chosen.items())


def test_one_unfillable_length_does_not_end_the_plan():
    rows, placed, sequences = packing.plan_windows({2000: 5, 1024: 1000, 700: 3, 648: 3})
    # 700 + 700 + 648 fills one window; what is left of these two lengths fills none.
    assert placed == {2000: 0, 1024: 1000, 700: 2, 648: 1} and sequences == 501


def test_word_model_scores(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + [" ".join(["the cat sat on the mat"] * rng.randint(1, 9)) for _ in range(80)]
    docs = frame(spark, texts).withColumn("train", F.col("doc_id") % 4 != 0)
    found = {r["doc_id"]: r for r in ngram.score_texts(docs).collect()}
    tokens = [[*WORDS.findall(t or ""), None] for t in (str.lower(t) if t and t.isascii() else t for t in texts)]
    counts = Counter(w for i, own in enumerate(tokens) if i % 4 for w in own)
    total, known = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
    assert sum(found[i]["score"] for i in range(12, 80, 4)) > sum(found[i]["base_score"] for i in range(12, 80, 4))
    assert ngram.score_texts(docs.limit(0)).count() == 0


def test_word_model_learns_from_all_blocks(spark, monkeypatch):
    rng = random.Random(9)
    docs = frame(spark, [sentence(rng, rng.randint(5, 80)) for _ in range(200)]).withColumn("train", F.col("doc_id") % 4 != 0)
    whole = {r["doc_id"]: r["score"] for r in ngram.score_texts(docs).collect()}
    monkeypatch.setattr(ngram, "BLOCK_CHARS", 10_000)
    assert {r["doc_id"]: r["score"] for r in ngram.score_texts(docs).collect()} == pytest.approx(whole)


def test_token_trees_follow_edits(spark):
    rng = random.Random(9)
    texts = ODD_TEXTS + ["  ".join(sentence(rng, 7) for _ in range(rng.randint(1, 90))) for _ in range(30)]
    edits = [[(rng.randint(0, 5000), rng.randint(0, 90), rng.choice(["", " ", "x's  y", "\n"])) for _ in range(4)] for _ in texts]
    edits[0], edits[3] = None, [None, (None, None, None)]
    rows = spark.createDataFrame(list(enumerate(edits)), f"doc_id long, edits {token_trees.EDITS}")
    edited = token_trees.apply_edits(token_trees.with_trees(frame(spark, texts, tree=1)).join(rows, "doc_id"))
    encode = token_trees.encoding(token_trees.default_vocabulary()).encode_ordinary
    for r in edited.collect():
        text = texts[r["doc_id"]] or ""
        for start, removed, inserted in filter(None, edits[r["doc_id"]] or []):
            start = min(start or 0, len(text))
            text = text[:start] + (inserted or "") + text[start + (removed or 0):]
        assert (r["text"] or "") == text and r["n_tokens"] == len(encode(text))


def test_archive_records_link_to_their_source(spark):
    page = "<html><head><title>T</title></head><body><p>One &amp; two</p><script>x</script><div>three</div></body></html>"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n" + page.encode()
    record = archive.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x:1>"), ("WARC-Target-URI", "http://a")], body)
    rows = [(1, record), (2, None), (3, b""), (4, b"WARC/1.1\r\nWARC-Type: request\r\n\r\n"), (5, record[:40])]
    found = archive.derive(spark.createDataFrame(rows, "id long, record binary")).orderBy("record_type").collect()
    assert [r["record_type"] for r in found] == ["conversion", "metadata"] and found[0]["block"] == b"One & two\nthree"
    assert {(r["refers_to"], r["target_uri"], r["source_row"]) for r in found} == {("<urn:x:1>", "http://a", 1)}
    about = found[1]["block"].decode()
    assert found[0]["record_id"] in about and "http-header-x-a: 1" in about and archive.digest(page.encode()) in about
    head, _, block = bytes(found[0]["record"]).partition(b"\r\n\r\n")
    assert block == bytes(found[0]["block"]) + b"\r\n\r\n" and f"Content-Length: {len(found[0]['block'])}".encode() in head


def test_page_text_of_unclosed_elements():
    """A page of any length is searched once, also if nothing that it opens is closed."""
    page = "<!-- a --><p>one<script>x</script >two</P><STYLE>y</style><header>three</header>"
    assert archive.page_text(page) == "one two\nthree"
    for part in ("<script ", "<!-- ", "<head>", "<a "):
        text = archive.page_text(page + part * 200_000)
        assert text.startswith("one two\nthree") and len(text) <= 15 + len(part) * 200_000


def test_archive_undoes_codings():
    page = "<p>Grüße</p>".encode() * 9000
    packed, bare = gzip.compress(page), zlib.compressobj(wbits=-15)
    chunks = lambda b: b"".join(b"%x;a=b\r\n%s\r\n" % (len(b[i:i + 999]), b[i:i + 999]) for i in range(0, len(b), 999)) + b"0\r\n\r\n"
    cases = [("Transfer-Encoding: chunked", chunks(page)), ("Content-Encoding: gzip", packed),
             ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks(packed)),
             ("Content-Encoding: gzip", gzip.compress(page[:70]) + gzip.compress(page[70:])),
             ("Content-Encoding: deflate", zlib.compress(page)), ("Content-Encoding: deflate", bare.compress(page) + bare.flush()),
             ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page)]
    for headers, body in cases:
        response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + body
        record = archive.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x:1>")], response)
        assert archive.derived_records(record)[0][8].decode() == "\n".join(["Grüße"] * 9000), headers


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    vectors = (rng.integers(-3, 4, (900, 6)) / 64).tolist()
    rows = list(enumerate(vectors)) + [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k_inner_products(top_k.whole_vectors(table), F.col("id") % 20 == 0, 7).collect()
    whole = np.floor(64 * np.array(vectors)).astype(int)
    want = {(q, r + 1, int(v), int(whole[q] @ whole[v])) for q in range(0, 900, 20)
            for r, v in enumerate(sorted((v for v in range(900) if v != q), key=lambda v: (-(whole[q] @ whole[v]), v))[:7])}
    assert {tuple(r) for r in found} == want
    assert top_k.top_k_inner_products(top_k.whole_vectors(table.limit(0)), F.lit(True)).count() == 0
