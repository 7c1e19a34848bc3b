"""Each operator against a plain, slow version on small tables with nulls,
empty texts, repeated rows, repeated ids and further columns. All texts are
made up for the tests."""

import base64
import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from amrscope.llm import (bpe, context_tree, jaccard, licenses, mixing, quality, queries, simhash, suffixes,
                          token_shards, toxicity)

SCHEMA = "doc_id long, text string, source string, key long, n_tokens string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ké", "the", "Ort", "sin", "um") for b in ("", "na", "lo", "ti.", "'s", "ß")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, shared = text(120), text(40)
    near = base.split()
    near[60] = "changed"
    rows = [(1, base), (2, " ".join(near)), (3, base), (4, text(50) + "\n" + shared), (5, shared + "\t" + text(70)),
            (6, None), (7, ""), (8, "two words"), (9, "TWO words"), (10, " \n "), (11, text(2000)), (None, text(30)),
            (12, text(9)), (12, text(9)), (13, "a a a a a a a"), (-4, shared[:100]), (14, "x" * 300), (15, "x" * 120)]
    rows += [rows[3]]
    return [(i, t, f"s{(i or 0) % 3}" if i != 9 else None, 7, "other") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(items):
    return sorted(items, key=repr)


def test_token_shards_round_trip(spark, rows, docs, nothing, workdir):
    got = token_shards.read_token_shards(spark, token_shards.write_token_shards(docs, f"{workdir}/a"))
    tokenizer = Tokenizer.from_file(token_shards.word_vocabulary())
    start, want = 0, []
    for i, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want
    empty = token_shards.read_token_shards(spark, token_shards.write_token_shards(nothing, f"{workdir}/b"))
    assert empty.count() == 0


def test_grammar_keeps_documents_apart():
    ids = np.array([5, 6] * 200 + [1] + [6, 5] * 100 + [1, 1], np.uint16)
    offsets = np.array([0, 401, 602, 603])
    rules, lengths, symbols, at = token_shards.compress(ids, offsets)
    assert len(symbols) < len(ids) / 4
    shard = token_shards.Shard(*(x.astype(t).tobytes() for x, t in ((rules, "<u2"), (lengths, "<i4"), (symbols, "<u2"), (at, "<i8"))))
    for k in range(3):
        assert (shard.document(k) == ids[offsets[k]:offsets[k + 1]]).all()


def test_context_tree_is_a_distribution_and_learns():
    strings = context_tree.text_strings([b"aba \0", b"abc \0", b"\0"])[0]
    every = np.unique(((strings >> 8 << 8)[:, None] | np.arange(256)).ravel())
    times = np.where(np.isin(every, strings), 40, 0)
    tree = context_tree.BitTrees(every, times, 0)
    chance = tree.chance_of_one()
    likely = np.where(tree.bit == 1, chance, 1 - chance).prod(1)
    for context in np.unique(every >> 8):
        assert likely[every >> 8 == context].sum() == pytest.approx(1)
    assert likely[times > 0].min() > 0.2


def test_document_scores(spark, rows, docs, nothing, workdir):
    got = context_tree.score_documents(spark, docs, f"{workdir}/a").collect()
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1
    tokens = [(r[0], (r[1] or "").encode().lower().split() + [b""]) for r in rows]
    seen = Counter(w for i, t in tokens if not held(i) for w in t)
    total = sum(seen.values())
    base = lambda t: sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in t)
    want = [(i, held(i), len(t), sum(w in seen for w in t), total, round(base(t), 6)) for i, t in tokens]
    assert _sorted((*r[:5], round(r.base_score, 6)) for r in got) == _sorted(want)
    assert all(r.score < 0 for r in got)
    # the same tree over all running text at once
    texts = [b"".join(w + b" " if w else b"\0" for w in t) for _, t in tokens]
    strings, lengths = context_tree.text_strings(texts)
    owner = np.repeat(np.arange(len(texts)), lengths)
    every, at = np.unique(strings, return_inverse=True)
    times = np.bincount(at, np.array([not held(i) for i, _ in tokens], float)[owner], len(every))
    tree = context_tree.BitTrees(every, times, 0)
    chance = tree.chance_of_one()
    cost = np.log10(np.where(tree.bit == 1, chance, 1 - chance)).sum(1)
    scores = np.bincount(owner, cost[at])
    want = sorted((len(t), scores[k]) for k, (_, t) in enumerate(tokens))
    assert np.allclose(sorted((r.n_tokens, r.score) for r in got), want, rtol=1e-5)
    assert context_tree.score_documents(spark, nothing, f"{workdir}/b").count() == 0


def test_word_order_counts(spark, workdir):
    """Made-up texts: of two documents that are held out, one has the words in
    the order of the others and one in reverse."""
    words = "one two three four five six seven".split()
    held = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    rows = [(i, " ".join(words * 5)) for i in range(40) if i != held[1]] + [(held[1], " ".join(words[::-1] * 5))]
    got = {r.doc_id: r for r in context_tree.score_documents(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), f"{workdir}/a").collect()}
    same, turned = (got[i] for i in held)
    assert same.base_score == pytest.approx(turned.base_score) and same.score > turned.score + 5


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("block", [512, 2])
def test_shingle_links(spark, rows, docs, nothing, workdir, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    low = lambda i: -math.inf if i is None else i
    sets = [(low(r[0]), _shingles(r[1], 3)) for r in rows]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = jaccard.link_documents(spark, docs, f"{workdir}/a").collect()
    assert _sorted((low(r.doc_id), r.n_shingles, low(r.component_id)) for r in got) == _sorted(
        (i, len(s), group[i]) for i, s in sets)
    assert jaccard.link_documents(spark, nothing, f"{workdir}/b").count() == 0


def test_words_are_encoded_like_whole_texts():
    """Made-up texts where case, marks, punctuation and white space meet."""
    encoder = token_shards.load_encoder(token_shards.word_vocabulary())
    texts = ["", "\0", "a\0 b \0", "It's, it's!! DON'T'S. x'", "\u0130stanbul \u0130", "H\u0331 \u1e96 h\u0331,", "caf\u00e9. \u201cq\u201d.",
             " \t lead\xa0nb\u2003sp ", "12,345.67$ a1b2.", "<|endoftext|> x", "\u3000\u4f60\u597d\uff0c", "\x1c\x85 a\x1fb.", "a\x01. A_b_ a. A."]
    ids, offsets = encoder.encode([t.encode() for t in texts])
    for k, text in enumerate(texts):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[offsets[k]:offsets[k + 1]].tolist() == whole + [token_shards.END_ID]


def test_byte_bpe_equals_the_library(spark, rows, docs):
    with open(bpe.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.encode_documents(docs).collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    ids = {(r[0], r[1] or ""): library.encode_ordinary(r[1] or "") for r in rows}
    assert got == {(i, len(x), sha(",".join(map(str, x)).encode()), sha(t.encode())) for (i, t), x in ids.items()}
    own, rng = bpe.load_bpe(bpe.rank_file()), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("ab s's't're llvem d'  \n\n\t é1２½_-–'\"\0\x1c\x85中") for _ in range(rng.randint(0, 14)))
        assert own.encode(text) == library.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()
    # one slice of half a million letters, and slices around the length from which a heap merges them
    for text in ["thequickbrown" * 40_000, *("".join(rng.choices(["th", "e", "in", "ß", "on"], k=n)) for n in range(30, 90))]:
        assert own.encode(text) == library.encode_ordinary(text)


def test_source_targets_are_refilled(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 400), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    total, weights, caps = 1.5 * 1410, {"a": 3, "b": 1, "c": 2, None: 3}, {"a": 20, "b": 2000, "c": 800, None: 0}
    want, free = {}, set(weights)
    while True:
        level = (total - sum(want.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > caps[s]}
        if not over:
            break
        want |= {s: caps[s] for s in over}
        free -= over
    assert got == pytest.approx(want | {s: level * weights[s] for s in free})


def test_mix_repeats_whole_rows(docs, nothing):
    mixed = mixing.mix_sources(docs)
    assert mixed.where("copies > 2").count() == 0
    again = mixing.mix_sources(docs.repartition(5))
    assert _sorted(map(repr, mixed.collect())) == _sorted(map(repr, again.collect()))
    out = mixing.repeat_documents(mixed)
    assert out.columns == docs.columns and out.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(nothing).count() == 0


def test_license_names_and_notices(spark):
    docs = spark.createDataFrame([
        (1, "the MIT-License and mit license"), (2, "x\nReleased under the terms of the MIT licence"),
        (3, "Licensed under the Apache License, Version 2.0."), (4, None), (5, "general public\nlicense"),
        (6, "Licensed under CC BY-NC 4.0")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in
           licenses.scan_licenses(docs).collect()}
    assert got[1] == (6, 2, 1, 4, "mit", "mit")
    assert got[2][1:] == (0, None, None, "", "")
    assert got[3] == (8, 1, 3, 3, "apache", "apache")
    assert got[4] == (0, 0, None, None, "", "") and got[5][1:5] == (1, 0, 0, "gpl")
    assert got[6][4:] == ("", "cc-by-nc")


def test_wrapped_notices_are_found(spark):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided "
           "that the following conditions\n# are met:")
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0."
    apart = "subject to the terms\n" + "of other words " * 9 + "\nthe mozilla public\nlicense"
    docs = spark.createDataFrame([(1, bsd), (2, "x " * 500 + mpl), (3, apart)], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: ("bsd", 1.0), 2: ("mpl", 1.0), 3: ("", 0.0)}


def test_near_fingerprints_are_all_found(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    flipped = [b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (1, 3, 4, 8, 11, 12)]
    prints = sorted({simhash.signed(x) for x in base + flipped})
    rows = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    distance = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count()
    want = {(a, b, distance(a, b)) for a in prints for b in prints if distance(a, b) <= 11}
    assert set(map(tuple, simhash.near_fingerprints(rows, rows, 11).drop("n").collect())) == want
    usual = {x for x in want if x[2] <= simhash.RADIUS}
    assert set(map(tuple, simhash.near_fingerprints(rows, rows).drop("n").collect())) == usual
    close = {x for x in want if x[2] <= 3}
    assert set(map(tuple, simhash.near_fingerprints(rows, rows, 3).drop("n").collect())) == close


def test_matching_documents_can_be_told(spark, workdir):
    """Made-up words: three equal texts and one with a word changed."""
    words = [f"word{i * i}" for i in range(80)]
    other = " ".join(words[:40] + ["changed"] + words[41:])
    texts = {100: " ".join(words), 101: " ".join(words), 102: " ".join(words), 103: other, 104: "something else entirely"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: r for r in queries.simhash_fingerprints(spark, workdir).collect()}
    assert {i for i, r in got.items() if r.fingerprint in got[100].near_fingerprints} == {100, 101, 102, 103}
    assert got[100].n_near == 4 and got[101].n_near is None


def test_misspelled_terms_are_found():
    lexicon = toxicity.Lexicon({"wretched": 2.0, "fool": 1.0}, {"loath": 3.0})
    assert lexicon["loathing"] == (3.0, True) and lexicon["loaf"] is None
    assert lexicon["wretched"] == (2.0, True) and lexicon["wretchd"] == (2.0, False) == lexicon["wrretched"]
    assert lexicon["fooll"] is None and lexicon["stretched"] is None
    plain = toxicity.document_features("you wretched thing", lexicon)
    quoted = toxicity.document_features('he said "wretched" once', lexicon)
    assert plain[1] > 0 == quoted[1] and quoted[3] > 0


def test_automaton_finds_all_terms_one_edit_away():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(6)
    word = lambda low, high: "".join(rng.choice("ab") for _ in range(rng.randint(low, high)))
    terms = {word(6, 8): float(i) for i in range(12)}
    lexicon = toxicity.Lexicon(terms, {})
    for other in {word(0, 10) for _ in range(800)} - set(terms):
        near = [w for t, w in terms.items() if distance(t, other) == 1]
        assert set(lexicon.one_edit(other)) == set(near)
        assert lexicon[other] == ((max(near), False) if near else None)


def test_toxicity_learns_from_labels(spark, nothing):
    rng = random.Random(4)
    text = lambda bad: " ".join(rng.choice(["lamp", "river", "stone", "cloud"]) for _ in range(20)) + " wretched" * bad
    rows = [(i, text(i % 2), "s", 0, "") for i in range(200)] + [(900, None, "s", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert all(r.predicted == (r.doc_id % 2 if r.doc_id < 900 else 0) for r in got) and len(got) == 201
    assert toxicity.score_toxicity(docs, labels.where("toxic = 2")).where("predicted = 1").count() == 0


def _without_repeats(rows):
    low = lambda i: -math.inf if i is None else i
    first = {}
    for i, text in sorted(((low(r[0]), (r[1] or "").encode()) for r in rows)):
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    want = []
    for i, text in ((low(r[0]), (r[1] or "").encode()) for r in rows):
        gone = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < i for q in range(p, p + 50)}
        want.append((i, bytes(b for q, b in enumerate(text) if q not in gone)))
    return _sorted(want)


def _kept(cut):
    return _sorted((-math.inf if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in cut.collect())


def test_repeated_strings(spark, rows, docs, nothing, workdir):
    assert _kept(suffixes.remove_repeats(spark, docs, f"{workdir}/a")) == _without_repeats(rows)
    short = suffixes.shorten_documents(spark, docs, f"{workdir}/b")
    assert short.columns == docs.columns and short.where("text = ''").count() == 0
    assert suffixes.remove_repeats(spark, nothing, f"{workdir}/c").count() == 0


def test_shared_passages_go_from_every_copy_of_a_section(spark, workdir):
    """Made-up letters: a passage of an earlier document stands in sections
    that a later document, or several texts of one id, repeat."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    rows = []
    for i in range(0, 120, 3):
        passage = text(rng.randint(50, 90))
        section = text(60) + passage + text(60)
        rows += [(i, text(40) + passage + text(40)), (i + 1, section + text(30) + section + text(20) + section),
                 (i + 2, text(35) + section), (i + 1, text(25) + section + text(10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert _kept(suffixes.remove_repeats(spark, docs, f"{workdir}/a")) == _without_repeats(rows)


def test_quality_counts_and_verdict(spark, docs, nothing):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    junk = "\n".join(f"*** BUY{i} $$$ NOW{i}" for i in range(30))
    rows = [(i, good.replace("word", f"w{i}o") if i % 2 else junk.replace("BUY", f"BUY{i}")) for i in range(60)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    field = quality.fit_quality_field(made, labels)
    assert all(r.kept == bool(r.doc_id % 2) for r in quality.judge_quality(made, field).collect())
    got = {r.doc_id: r for r in quality.judge_quality(docs, field, carry=True).collect()}
    assert got[13][1:6] == (7, 7, 0, 0, 7) and got[13].base_failed and got[6].n_words == 0
    assert got[1].document.key == 7
    assert quality.judge_quality(nothing, field).count() == 0
    assert quality.repeated_words(b"a b c x a b c y".split()) == 6


def test_quality_is_learned_from_whole_texts(spark):
    # made up for the test: documents differ after 70 equal lines
    same = "\n".join(f"line {i} says the same in every text." for i in range(70))
    good, junk = "\n".join(["more of the same."] * 30), "\n".join(["buy $$$ now"] * 200)
    made = spark.createDataFrame([(i, f"{same}\n{good if i % 2 else junk}") for i in range(40)] + [(41, None)], "doc_id long, text string")
    field = quality.fit_quality_field(made, spark.createDataFrame([(i, i % 2) for i in range(42)], "doc_id long, quality int"))
    shares = {r.doc_id: r.content_share for r in quality.judge_quality(made, field).collect()}
    assert min(shares[i] for i in range(1, 40, 2)) > 0.9 and max(shares[i] for i in range(0, 40, 2)) < 0.6


def test_quality_without_labels(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert not quality.fit_quality_field(nothing, labels)[0].any()


def test_likelihood_of_labelled_lines_has_the_right_gradient():
    rng = np.random.default_rng(3)
    lines, y, scale = [rng.random((n, quality.N_FEATURES)) for n in (1, 4, 7)], np.array([0, 1, 1]), np.array([0.5, 0.25])
    theta = rng.normal(size=2 * quality.N_FEATURES + 4)
    value = lambda t: quality._likelihood(lines, y, t, scale)
    for k, step in enumerate(np.eye(len(theta)) * 1e-6):
        assert (value(theta + step)[0] - value(theta - step)[0]) / 2e-6 == pytest.approx(value(theta)[1 + k], abs=1e-6)


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    for _ in range(50):
        emit, trans = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
        paths = [[k >> i & 1 for i in range(6)] for k in range(64)]
        cost = lambda p: sum(emit[i, s] for i, s in enumerate(p)) + sum(trans[a, b] for a, b in zip(p, p[1:]))
        assert quality.viterbi(emit, trans) == max(paths, key=cost)
