"""Corpus operators against plain Python versions on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from weekcast.llm import alignment, bpe, chat_format, exact_dedup, merkle, packing, quality_model, quality_rules, sharding, simhash, token_counts, toxicity, url_filter
from weekcast.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t", "One.", "one two three one two three", "Same  text\nhere", "Same text here", "Same text here",
         "日本語 テスト 🎉", "a  b   c\n\n  d  ", "don't <|endoftext|> stop", "ÄÖ ß é ΑΣ", "x" * 5000, "w1 w2 w3 w4 " * 400]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with nulls, a repeated row, a null id and a column named like a result."""
    rows = [(k, t, "en", "s", len(t or ""), "x") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules_count_like_plain_python(docs, nothing):
    for r in quality_rules.score_texts(docs).where("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else set(range(len(words)))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality_rules.score_texts(nothing).count() == 0


def test_cleaning_drops_lines_and_rejects_documents(spark):
    good = " ".join(f"word{k}" for k in range(60)) + "."
    rows = [(1, good), (2, good + "\nPlease enable JavaScript"), (3, good + "\n" + " | ".join(f"menu{k}" for k in range(90)))]
    docs = spark.createDataFrame([(k, t, None, None, 0, "x") for k, t in rows], SCHEMA)
    out = {r.doc_id: r for r in quality_rules.clean_documents(docs).collect()}
    assert set(out) == {1, 2} and out[2].text == good and out[2].n_chars == len(good) and out[1].kept == "x"


def test_long_lines_may_mention_a_boilerplate_phrase(spark):
    article = " ".join(f"word{k}" for k in range(300)) + " and the privacy policy " + " ".join(f"term{k}" for k in range(300)) + "."
    docs = spark.createDataFrame([(1, article + "\nRead our Privacy Policy and Terms of Service.", None, None, 0, None)], SCHEMA)
    assert [r.text for r in quality_rules.clean_documents(docs).collect()] == [article]


def test_url_rules(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow"), (None, "block")], "rule string, verdict string")
    urls = {"http://BAD.com/en/1?x": "bad.com/en/", "https://www.bad.com/en/": "www.bad.com/en/", "http://a.bad.com/en/": "bad.com/en/",
            "http://notbad.com/en/": "com/", "http://bad.com": None, "bad.com/en/": None, None: None, "http://x.org/://bad.com/en/": None}
    pages = spark.createDataFrame([(k, u, "r") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [got[k].rule for k in range(len(urls))] == list(urls.values())
    assert [got[k].verdict for k in (0, 1, 4)] == ["block", "allow", "allow"]
    assert url_filter.filter_urls(pages, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == len(urls)


def test_packing_is_gapless_and_matches_the_library(spark, docs, nothing):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 64).collect()
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == k})
        assert pieces == [(n, s, len(ids[s : s + 64]), zlib.crc32(bpe.packed(ids[s : s + 64]))) for n, s in enumerate(range(0, len(ids), 64))]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert packing.pack_documents(nothing, path).count() == 0


def test_sum_of_squares_takes_the_cheapest_gap():
    rng, cap, packer, gaps = random.Random(1), 20, packing.SumOfSquares(20), {}
    for _ in range(300):
        n = rng.randint(1, cap)
        squares = lambda g: sum(x * x for k in range(1, cap) for x in [list(g.values()).count(k)])
        choices = [squares({**gaps, s: g - n}) for s, g in gaps.items() if g >= n] + [squares({**gaps, -1: cap - n})]
        sequence, offset = packer.place(n)
        assert offset == cap - gaps.get(sequence, cap)
        gaps[sequence] = cap - offset - n
        assert squares(gaps) == min(choices)


def test_chats_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks.
    odd = ["\\### Assistant: </turn> ok", "<turn><text>\\", "</turn></turn>", "\\<\\/turn>", "", None, "<", "a\nb"]
    turns = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(odd)] + [(2, 0, "assistant", "first"), (2, 1, None, None), (None, 0, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.chat_digests(rows).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), digest(learned))
    assert [got[c].valid for c in (1, 2, None)] == [True, False, False]


def test_token_counts_match_the_unigram_model(spark, docs, nothing):
    rng = random.Random(2)
    pieces = [(p, float(-rng.randint(1, 6))) for p in {"▁", *"abc", *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)), "▁a", "▁ab"}]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0))
    counter = token_counts.UnigramCounter(pieces)
    for _ in range(500):
        text = "".join(rng.choices("aabbcc xy", k=rng.randint(1, 30)))
        assert counter.count(text) == len(library.encode("▁" + text.replace(" ", "▁")).ids), text
    path = vocabulary("piece_bpe_32k.model")
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}[0] == 0
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_encoding_matches_the_library(docs, nothing):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_documents(docs, path).where("doc_id is not null").collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(r.ids)).cast("I")) == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoding_digests(nothing, path).count() == 0


@pytest.mark.parametrize("distance", range(5))
def test_near_links_match_all_pairs(spark, distance):
    """Few and many fingerprints to a bucket, at every supported distance."""
    rng = random.Random(distance)
    prints = [0, *[rng.getrandbits(64) for _ in range(30)]]
    for k in range(300):
        x = prints[1] if k % 3 == 0 else rng.choice(prints)
        for _ in range(rng.randint(1, distance + 2)):
            x ^= 1 << rng.randrange(64)
        prints.append(x)
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in prints})
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    root, before = {x: x for x in prints}, None
    while root != before:
        before = dict(root)
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    links = simhash.near_pairs(spark.createDataFrame([(x,) for x in prints], "fp long"), distance)
    assert {(r.a, r.b) for r in links.collect()} <= set(near)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {x: found.get(x, x) for x in prints} == root


def test_chain_budgets_pass_every_near_pair(spark):
    """No pair within the distance is pruned, and most pairs beyond it are."""
    rng = random.Random(8)
    rows = []
    for _ in range(3000):
        a, flips = rng.getrandbits(64), rng.sample(range(64), rng.randint(0, 12))
        b = a ^ sum(1 << k for k in flips)
        rows.append((*[x - (1 << 64) if x >> 63 else x for x in (a, b)], len(flips)))
    pairs = spark.createDataFrame(rows, "a long, b long, bits int")
    for distance, segments in [(2, 4), (3, 8), (4, 8)]:
        passed = pairs.where(simhash.within_budgets(F.col("a"), F.col("b"), distance, segments))
        near, far = F.col("bits") <= distance, F.col("bits") > 2 * distance
        assert passed.where(near).count() == pairs.where(near).count()
        assert passed.where(far).count() < pairs.where(far).count() / 2


def test_fingerprints_match_plain_python(spark):
    """Every bit counted one by one, over fewer words than a shingle and more hashes than one step takes."""
    texts = ["", "One", "one TWO", "a b c a b c", "ÄÖ ß\u00a0é\x0bΑΣ x", " ".join(f"w{k % 97}" for k in range(500))]
    for text in texts:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, at_once=50) & (2**64 - 1) == want


def test_near_duplicates_of_odd_rows(docs, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).where("doc_id is not null").collect()}
    assert got[1].component_id == got[2].component_id == 0 and got[0].fingerprint == "0" * 16
    assert got[7].component_id == got[6].component_id == got[5].component_id == 5
    assert simhash.near_duplicates(nothing).count() == 0 and simhash.drop_near_duplicates(docs).columns == docs.columns


def test_one_near_copy_stays_whatever_the_ids(spark):
    """Null and repeated ids neither take unlike texts along nor keep copies."""
    same, other, third = (" ".join(f"{w}{k}" for k in range(40)) for w in ("same", "other", "third"))
    rows = [(1, same), (None, same.upper()), (None, other), (None, other.upper()), (2, third), (2, same.title()), (3, "alone"), (3, "alone"), (None, "last"), (None, "last")]
    docs = spark.createDataFrame([(k, t, None, None, None, None) for k, t in rows], SCHEMA)
    got = [(r.doc_id, r.text.lower()) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, same), (None, other), (2, third), (3, "alone"), (None, "last")], key=str)


def test_quality_network_learns_bytes(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(k, " ".join(word() + ("##" if k % 3 == 0 else "") for _ in range(60)), None, None, None, None) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None)], SCHEMA)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    held = quality_model.score_quality(docs, labels).join(labels, "doc_id").where("held_out")
    assert held.where("predicted = quality").count() >= 0.95 * held.count() > 0
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda t: F.pmod(F.length(t), F.lit(3)).cast("string")])
def test_exact_copies(docs, nothing, digest):
    """Also with a digest that many texts share, so only the comparison of texts tells them apart."""
    rows = exact_dedup.find_copies(docs, digest=digest).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count() and [got[k].keep_id for k in (0, 1, 2, 5, 6, 7)] == [2, 2, 2, 5, 5, 5]
    assert got[5].group_size == 4 and got[7].text_sha256 == hashlib.sha256(b"Sametexthere").hexdigest()
    assert sum(r.kept for r in rows if r.keep_id == 5) == 1
    assert exact_dedup.find_copies(nothing).count() == 0
    assert exact_dedup.drop_copies(docs).count() == sum(r.kept for r in rows)


def test_shards_are_even_gapless_and_keep_copies(spark, nothing):
    rows = [(k, f"text {k // 2 if k < 400 else k} " * 5, None, None, None, None) for k in range(3000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), shards=4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    apart = got[got.doc_id < 400].assign(pair=lambda d: d.doc_id // 2).groupby("pair").shard.nunique()
    assert (apart == 1).mean() > 0.95
    assert sharding.assign_shards(nothing).count() == 0


def test_shards_gather_large_groups_and_move_small_ones_whole(spark):
    """A third of all rows fills about 8 of 24 shards, and a quarter of a shard lies in one."""
    text = lambda k: "large" if k < 8000 else "small" if k < 8250 else f"{k:05}"
    got = sharding.assign_shards(spark.createDataFrame([(k, text(k), None, None, None, None) for k in range(24000)], SCHEMA)).toPandas()
    assert got.groupby("shard").size().agg(lambda n: n.max() - n.min()) <= 2
    assert got[got.doc_id < 8000].groupby("shard").size().nlargest(9).sum() > 0.99 * 8000
    assert got[(got.doc_id >= 8000) & (got.doc_id < 8250)].shard.nunique() == 1
    copies = spark.createDataFrame([(k, f"{k // 8:05}", None, None, None, None) for k in range(24000)], SCHEMA)
    got = sharding.assign_shards(copies).toPandas()
    assert got.groupby("shard").size().agg(lambda n: n.max() - n.min()) <= 2
    assert (got.groupby(got.doc_id // 8).shard.nunique() > 1).sum() <= 3 * 24


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of leaves, and for each leaf the digests before and after it on its way up."""
    beside, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, k in enumerate(at):
            beside[i].append(("".join(level[k - k % 3 : k]), "".join(level[k + 1 : k - k % 3 + 3])))
        at, level = [k // 3 for k in at], [hashed(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], beside


def test_manifest_matches_a_plain_tree(spark, nothing):
    """One source spans several blocks; others hold one leaf, no name or repeated rows."""
    rows = [(k, f"text {k}\nend", "en", "big", k, "x") for k in range(2500)]
    rows += [(9000, None, None, None, None, None), (9001, "", "de", "b", 0, None), (9001, "", "de", "b", 0, None), (None, "ä", None, "c", 1, None)]
    copies = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    found = merkle.check_copies(copies, "copy").collect()
    got = {(r.doc_id, r.proof_sha256): r for r in found}
    leaf = lambda r, text: hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)])
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: r[0] or 0) for s in (None, "b", "big", "c")]
    trees = [plain_tree([leaf(r, r[1]) for r in g]) for g in groups]
    root, top = plain_tree([t[0] for t in trees])
    assert len(found) == len(rows)
    for own, (subroot, beside), above in zip(groups, trees, top):
        for r, path in zip(own, beside):
            path = path + above
            out = got[r[0], hashed(*[a + b for a, b in path])]
            node = leaf(r, r[1].replace("\n", "") if r[1] and r[0] is not None and r[0] % 2 == 0 else r[1])
            for before, after in path:
                node = hashed(before, node, after)
            assert (out.leaf, out.subroot, out.root, out.folded_root, out.verified) == (leaf(r, r[1]), subroot, root, node, node == root)
    assert merkle.check_copies(nothing.withColumn("copy", F.col("text")), "copy").count() == 0


def test_galloping_finds_every_place():
    rng = np.random.default_rng(5)
    for _ in range(50):
        long, short = (np.unique(rng.integers(0, 500, n)) for n in (200, 60))
        start = rng.integers(0, len(long), len(short))
        assert (alignment.gallop(short, long, start) == np.searchsorted(long, short)).all()


def test_alignment_matches_plain_python(spark, docs, nothing, monkeypatch):
    paths = vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")
    a, b = map(alignment.Vocabulary, paths)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    groups, held = {}, Counter()
    for key, text in rows:
        if text:
            ids = [v.encode([text])[0] for v in (a, b)]
            ends = [list(itertools.accumulate(len(v.pieces[i]) for i in own)) for v, own in zip((a, b), ids)]
            cuts = [-1, *sorted(set(ends[0]) & set(ends[1]))]
            groups[key] = [[[i for i, e in zip(own, at) if low < e <= high] for own, at in zip(ids, ends)] for low, high in zip(cuts, cuts[1:])]
            held.update({(x, y) for g, h in groups[key] for x in g for y in h})
    most = {x: max(n for (z, _), n in held.items() if z == x) for x, _ in held}
    for wide in (alignment.WIDE, 1):
        monkeypatch.setattr(alignment, "WIDE", wide)
        once = alignment.Aligner(*paths).align([t or "" for _, t in rows])
        assert once["use_times"].sum() == once["n_links"].sum()
    for r in alignment.align_tokenizers(docs, *paths).collect():
        links = [(x, y) for g, h in groups.get(r.doc_id, []) for x in g for y in h]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups.get(r.doc_id, []))
        assert (r.n_groups, r.n_links, r.groups_sha256) == (len(groups.get(r.doc_id, [])), len(links), hashed(text) if text else "")
        assert (r.n_best, r.count_sum) == (sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))
    assert alignment.align_tokenizers(nothing, *paths).count() == 0


def test_alignment_writes_small_rows_only(spark):
    """Made-up texts of one portion with far more id pairs than a row may hold."""
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = alignment.align_portions(docs, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")).collect()
    lists = [[v for v in r if isinstance(v, list)] for r in rows]
    assert sorted(r.id for r in rows if r.first is None) == list(range(200)) and sum(len(r.pairs or []) for r in rows) > 2 * alignment.PAIRS_A_ROW
    assert max(len(v) for own in lists for v in own) <= alignment.PAIRS_A_ROW


def test_toxicity_is_learned_from_labels(spark, nothing):
    """Made-up insults: a stem with changing ends, sometimes spelt with a digit."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    insult = lambda: rng.choice(["zorgol", "z0rgol"]) + rng.choice(["ab", "ed", "ing"])
    rows = [(k, " ".join(insult() if k % 3 == 0 and rng.random() < 0.1 else word() for _ in range(80)), None, None, None, "x") for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None), (901, "", None, None, None, None), (None, "zorgoled", None, None, None, None)], SCHEMA)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [r for k, r in got.items() if k is not None and k < 400 and r.held_out]
    assert len(got) == 403 and len(held) > 50 and sum(r.predicted == (r.doc_id % 3 == 0) for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values()) and got[900].score == got[901].score < 0.5 and not got[None].held_out
    assert toxicity.score_toxicity(nothing, labels.limit(0)).count() == 0


def test_calibration_pools_falling_neighbours():
    at, chance = toxicity.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.ones(4))
    assert at.tolist() == [1, 2.5, 4] and chance.tolist() == [0, 0.5, 1]


def test_packed_ids_match_the_library_for_mixed_texts():
    """Made-up mixes of contractions, quotes, special tokens and spaces; later texts must not suffer from earlier ones."""
    path, rng = vocabulary("word_bpe_49k.json"), random.Random(7)
    library, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    parts = ["DON'T", "WON'T", "don’t", "İzmir", "İ", "I'LL", "'RE", "<|endoftext|>", "<|", "ΑΣ", "é", "ß", "가", "x1", "...", "\x1f", "\xa0", "　", "\n", " ", " ", "now", "we"]
    texts = ["Turkey’s DON'T WON'T go İzmir now", "now and then we go home", *["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(3000)]]
    for at in range(0, len(texts), 500):
        for text, ids in zip(texts[at : at + 500], encoder.encode(texts[at : at + 500])):
            assert ids == bpe.packed(library.encode(text, add_special_tokens=False).ids), text


def test_packed_words_are_learned_once_whatever_marks_follow(monkeypatch):
    """Made-up words with letters beyond ASCII; only the marks themselves are new behind a known word."""
    path = vocabulary("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    texts = ["straße", "straße. straße, straße!? straße<|", "ŉa. Āb. ǆ; ÷. a÷b. it's. it.'s ª. º!", "", "..."]
    assert encoder.encode(texts) == [bpe.packed(library.encode(t, add_special_tokens=False).ids) for t in texts]
    asked = []
    monkeypatch.setattr(encoder, "_ids", lambda text: asked.append(text) or np.zeros(0, "<u4"))
    assert encoder.encode(["Straße... ..."]) == [bpe.packed(library.encode("Straße... ...", add_special_tokens=False).ids)] and not any(asked)


def test_quality_network_sees_the_end_of_long_texts(monkeypatch):
    """Made-up texts that differ only near their end, read in several slices."""
    monkeypatch.setattr(quality_model, "SLICE", 1 << 12)
    rng = random.Random(8)
    text = lambda bad: "".join(rng.choices("abcdefgh ", k=9000)) + ("## $$ ## $$ " * 5 if bad else "")
    net = quality_model.train([text(k % 2) for k in range(80)], [1 - k % 2 for k in range(80)])
    assert sum((net.score(text(k % 2)) >= 0.5) == (k % 2 == 0) for k in range(40)) >= 36


def test_shards_link_empty_texts_and_report_sizes(spark):
    texts = [None, "", None, "", "ä", "ä", *[f"text {k}" for k in range(3000)]]
    got = sharding.assign_shards(spark.createDataFrame([(k, t, None, None, None, None) for k, t in enumerate(texts)], SCHEMA), shards=6).toPandas().set_index("doc_id")
    for k, t in enumerate(texts):
        raw = (t or "").encode()
        assert (got["size"][k], got.text_crc32[k]) == (len(raw) + 8, zlib.crc32(raw))
    assert got.shard[[0, 1, 2, 3]].nunique() == 1 and got.shard[[4, 5]].nunique() == 1


def test_url_rules_without_pages(spark):
    rules = spark.createDataFrame([("com/", "block")], "rule string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.filter_urls(pages, rules).count() == 0


def test_chats_without_turns(spark):
    assert chat_format.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
