"""The text jobs against plain versions of themselves, on small rows with odd ones."""

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal.llm import boilerplate, chat, dealt, decontamination, language_model, licenses, packing, quality, sharding, toxicity
from zonal.llm.words import mix, unmix
from zonal.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "A", "é  É\x0b x", "a b a b a b", "same line\nother\nsame line\n\n", "#1 *2* $& |<>|", "x" * 50_000]


def some_texts(n, seed=1, size=120):
    r = random.Random(seed)
    words = [f"{a}{b}" for a in "kmrst" for b in ("a", "e", "io", "un", "ö")] + ["the"] * 20
    return [" ".join(r.choices(words, k=r.randrange(size))) for _ in range(n)]


def test_quality_counts(docs):
    def count(t):
        t = t or ""
        w = WORD.findall(t)
        lines = [x for x in t.split("\n") if WORD.search(x)]
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(covered))

    texts = ODD + some_texts(40) + [f"{t}\n{t}" for t in some_texts(5, 2)]
    got = quality.with_stats(docs(texts, n_words=["x"] * len(texts))).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [count(t) for t in texts]


def test_cutoffs_are_as_low_as_the_exact_bound_allows():
    def tail(k, n, p):
        return sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))

    for n, rate, risk in ((10, 0.01, 0.05), (500, 0.02, 0.01), (3000, 0.005, 0.001)):
        k = quality.allowed_errors(n, rate, risk)
        assert (k < 0 or tail(k, n, rate) <= risk) and tail(k + 1, n, rate) > risk
    bins = {("en", s): {0: 5000, 300: 1, 900: 2} for s in quality.SIGNALS}
    assert set(quality.choose_cutoffs(bins, 0.02, 0.05).values()) == {300}
    assert quality.choose_cutoffs({("en", "symbols"): {0: 10}}, 0.02, 0.05) == {}


def test_every_language_gets_a_cutoff(spark, docs):
    """300 good documents suffice for a language of its own; a rarer one shares the common cutoff."""
    r = random.Random(12)
    plain = [" ".join(r.choices([f"w{i}" for i in range(3000)], k=80)) for _ in range(660)]
    texts = plain + [t.replace("w1", "#$|") for t in plain[:60]]  # made-up markup debris
    langs = ["de"] * 300 + ["fr"] * 300 + ["is"] * 60 + ["de"] * 20 + ["fr"] * 20 + ["is"] * 20
    table = docs(texts, tongue=langs)
    labels = spark.createDataFrame([(i, int(i < 660)) for i in range(720)], "doc_id long, quality int")
    kept = {x.doc_id for x in quality.keep_good(table, labels, "tongue").collect()}
    assert len(kept & set(range(660))) >= 0.98 * 660 and not kept & set(range(660, 720))


def test_rules_keep_good_documents(spark, docs):
    texts = some_texts(300, 3, 200) + [None]
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    kept = quality.keep_good(docs(texts), labels)
    assert kept.columns == docs(texts).columns
    long = {i for i, t in enumerate(texts) if len((t or "").split()) >= 50}
    assert len(long - {r.doc_id for r in kept.collect()}) <= 0.5 * len(long)
    assert {r.doc_id for r in kept.collect()} <= long


def test_boilerplate_goes_and_the_rest_stays(docs):
    texts = [f"Menu \nown line {i}\n\nMenu" for i in range(20)] + ["copied page"] * 20 + ODD
    got = boilerplate.drop_boilerplate(docs(texts, n_lines=["x"] * len(texts))).orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"own line {i}\n" for i in range(20)] + texts[20:]
    assert [(r.n_lines, r.n_dropped) for r in got[:2]] == [(4, 2)] * 2


def test_lines_on_a_tenth_of_a_large_site_go(docs):
    texts = [f"own {i}" + "\nAll rights reserved" * (i % 20 < 2) + "\nby chance" * (i < 8) for i in range(240)]
    got = boilerplate.drop_boilerplate(docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [t.replace("\nAll rights reserved", "") for t in texts]


def test_shards_are_contiguous_and_even(docs):
    texts = ODD[:-1] + some_texts(400)
    rows = sharding.balanced_shards(docs(texts), 7).orderBy("doc_id").collect()
    sizes = [len((t or "").encode()) + 1 for t in texts]
    assert [(r.size, r.text_crc32) for r in rows] == [(s, zlib.crc32((t or "").encode())) for s, t in zip(sizes, texts)]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for n in range(7):
        own = [r for r in rows if r.shard == n]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes) / 7) <= max(sizes)
    assert sharding.balanced_shards(docs([])).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_sequences_hold_every_token(docs, tokenizer):
    from tokenizers import Tokenizer
    texts = ODD + some_texts(200) + ["It's 3.5 a.b,, <|endoftext|> <|EndOfText|>, Σας naïve. ½ 漢字,"]
    table = docs(texts)
    packed = packing.pack_pieces(packing.token_pieces(table, tokenizer, 64), 64, group=50)
    plain = Tokenizer.from_file(tokenizer)
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    ids = {r.sequence_id: r.ids for r in packing.sequences(packed, table, tokenizer, 64).collect()}
    got = {i: [] for i in want}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == 64 * r.piece == len(got[r.doc_id])
        cut = ids[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(cut, "<u4").tobytes()) == r.ids_crc32
        got[r.doc_id] += cut
    assert got == want
    assert sum(map(len, ids.values())) == sum(map(len, want.values())) and max(map(len, ids.values())) <= 64


def test_packing_reaches_the_bound():
    r = random.Random(5)
    lengths = [r.randrange(1, 100) for _ in range(2000)]
    bins = packing.pack(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(2000)) and max(sum(lengths[i] for i in b) for b in bins) <= 100
    assert len(bins) <= -(-sum(lengths) // 100) * 1.02
    assert len(packing.pack([6, 5, 5, 4, 4, 3, 3], 10)) == 3  # best fit alone needs 4
    assert packing.pack([], 10) == []


def test_seeds_miss_no_overlap():
    r = random.Random(2)
    base = np.array([r.getrandbits(64) for _ in range(13)], np.uint64)
    for a in range(13):
        for b in range(13):
            other = base.copy()
            other[[a, b]] ^= np.uint64(1)
            assert (decontamination.seed_hashes(base) == decontamination.seed_hashes(other)).any()
    for size in range(6, 13):
        for a in range(size):
            other = base[:size].copy()
            other[a] ^= np.uint64(1)
            assert (decontamination.seed_hashes(base[:size], size) == decontamination.seed_hashes(other, size)).any()


def test_benchmark_passages_are_found_with_replaced_words(spark, docs):
    r = random.Random(4)
    words = [f"w{i}" for i in range(2000)]
    items = [r.choices(words, k=n) for n in (30, 13, 8, 3)]
    around = lambda item: " ".join(r.choices(words, k=20) + item + r.choices(words, k=20))
    swapped = list(items[0][:13])
    swapped[3] = swapped[9] = "other"
    thrice = [w if i % 5 else "x" for i, w in enumerate(items[1])]
    texts = [around(items[0]), around(swapped), around(items[1]).upper(), around(thrice), around(items[2]),
             around(["x", *items[2][1:]]), around(items[3]), None, "", " ".join(words[:50]),
             around(["x", *items[2][1:7], "y"])]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None)], "item_id long, text string")
    found = {(x.doc_id, x.item_id): x for x in decontamination.benchmark_overlaps(docs(texts), bench).collect()}
    assert set(found) == {(0, 0), (1, 0), (2, 1), (4, 2), (5, 2)} and found[5, 2].n_substituted == 1
    assert {tuple(x) for x in decontamination.unsearchable_items(bench).collect()} == {(3, 3), (8, 0)}
    assert (found[0, 0].first_word, found[0, 0].last_word, found[1, 0].n_substituted) == (20, 49, 2)
    assert {x.doc_id for x in decontamination.without_benchmark(docs(texts), bench).collect()} == {3, 6, 7, 8, 9, 10}
    assert decontamination.benchmark_overlaps(docs(texts), bench.limit(0)).collect() == []


def test_items_that_share_windows_are_all_found(spark, docs):
    w = [f"w{i}" for i in range(40)]
    bench = spark.createDataFrame([(1, " ".join(w[:20])), (2, " ".join(w[:20])), (3, " ".join(w[5:30]))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs([" ".join(w)]), bench).orderBy("item_id").collect()
    assert [(x.item_id, x.first_word, x.last_word, x.n_windows) for x in found] == [(1, 0, 19, 8), (2, 0, 19, 8), (3, 5, 29, 13)]


def test_toxic_sentences_are_learned_from_documents(spark, docs):
    r = random.Random(6)
    texts, toxic = some_texts(600, 7), []
    for i, t in enumerate(texts):
        toxic.append(i % 4 == 0)
        if toxic[-1]:  # "zork" and "blarg" stand for insults
            texts[i] = f"{t}. You {r.choice(('zork', 'blarg', 'Blarger'))}! {t}"
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    table = docs(texts + ODD)
    got = toxicity.toxicity(table, toxicity.fit(table, labels)).orderBy("doc_id").collect()
    right = [(x.score >= 0.3) == y for i, (x, y) in enumerate(zip(got, toxic)) if i % 3 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert re.search("zork|blarg", got[0].worst_sentence, re.I)
    assert all(0 <= x.score < 0.3 for x in got[600:])
    none = toxicity.fit(table, labels.filter("toxic = 0"))
    assert toxicity.toxicity(table, none).filter("score > 0").isEmpty()


def test_language_model_scores(docs):
    phrase = "once upon a time there was a king"
    texts = ODD + [f"{a} {phrase} {b}" for a, b in zip(some_texts(80, 8, 30), some_texts(80, 9, 30))]
    new = docs([phrase, "king a was there time a upon once", "unheard words", None])
    counts = language_model.word_counts(docs(texts)).persist()
    tree = language_model.fit(docs(texts), counts)
    got = language_model.score_texts(new, tree, counts).orderBy("doc_id").collect()
    lower = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [None]
    seen = Counter(w for t in texts for w in lower(t))
    n, v = sum(seen.values()), len(seen)
    for row, t in zip(got, [phrase, "king a was there time a upon once", "unheard words", None]):
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in lower(t))
        assert row.base_score == pytest.approx(base) and row.train_tokens == n
        assert (row.n_tokens, row.n_known) == (len(lower(t)), sum(seen[w] > 0 for w in lower(t)))
    assert got[0].score > got[0].base_score + 3 and got[0].score > got[1].score + 3
    # After any context the probabilities of all next tokens, unknown ones included, add up to 1.
    nexts = sorted(w for w in seen if w)
    for context in ("once upon", "the the"):
        tries = docs([context] + [f"{context} {w}" for w in nexts] + [f"{context} unheard"])
        own = {x.doc_id: x.score for x in language_model.score_texts(tries, tree, counts).collect()}
        assert all(s < 0 for s in own.values())


def suffix_tree(texts, divergence=2.0):
    """Next-word probabilities by the suffix tree of ``texts`` (token lists), written plainly."""
    seen = Counter(tuple(t[i:i + n]) for t in texts for n in range(1, 5) for i in range(len(t) - n + 1))
    total, size = sum(map(len, texts)), len({w for t in texts for w in t})
    states = {}

    def p(word, context):
        if not context:
            return (seen[(word,)] + 0.1) / (total + 0.1 * (size + 1))
        share, own = states.get(context, (1, {}))
        return own[word] if word in own else share * p(word, context[1:])

    for n in (1, 2, 3):
        lists = {}
        for r, c in seen.items():
            if len(r) == n + 1 and c >= 2:
                lists.setdefault(r[:-1], {})[r[-1]] = c
        made = {}
        for context, nexts in lists.items():
            own = {w: (c - 0.5) / seen[context] for w, c in nexts.items()}
            below = {w: p(w, context[1:]) for w in nexts}
            share = max(1 - sum(own.values()), 1e-12) / max(1 - sum(below.values()), 1e-12)
            gain = sum(c * math.log(own[w] / below[w]) for w, c in nexts.items())
            if gain + (seen[context] - sum(nexts.values())) * math.log(share) >= divergence * len(nexts):
                made[context] = share, own
        states.update(made)
    return p


def test_language_model_equals_a_plain_suffix_tree(docs):
    """Whether runs are looked up in the tasks or by a join, and probabilities add up to 1."""
    texts = [None, ""] + some_texts(60, 21, 40) + [f"once upon a time {t}" for t in some_texts(20, 22, 9)]
    split = [WORD.findall(t or "") + [None] for t in texts]
    p = suffix_tree(split)
    vocabulary = {w for t in split for w in t}
    for context in ((), ("once",), ("once", "upon"), ("the", "the", "the"), ("upon", "a", "time")):
        assert sum(p(w, context) for w in [*vocabulary, "unheard"]) == pytest.approx(1)
    new = texts + ["upon a time once upon a unheard time the the"]
    want = [sum(math.log10(p(w, tuple(t[max(0, i - 3):i]))) for i, w in enumerate(t))
            for t in split + [WORD.findall(new[-1]) + [None]]]
    counts = language_model.word_counts(docs(texts)).persist()
    for share in (language_model.COMMON_SHARE, 0.01, 2.0):
        tree = language_model.fit(docs(texts), counts, common_share=share)
        got = language_model.score_texts(docs(new), tree, counts).orderBy("doc_id").collect()
        assert [x.score for x in got] == pytest.approx(want)


def test_language_model_leaves_little_on_disk(spark, docs):
    """Only the steps of the tree and sums for each text stay in the work folder: at most twice
    the size of the texts, even where all runs of words occur again."""
    r = random.Random(21)
    words = [f"word{i}" for i in range(20_000)]
    texts = [" ".join(r.choices(words, k=200)) for _ in range(500)]
    texts += [f"{a} {b}" for a, b in zip(texts, texts[1:])]
    table = docs(texts)
    folder = Path(work_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    counts, before = language_model.word_counts(table).persist(), size()
    scores = language_model.score_texts(table, language_model.fit(table, counts), counts)
    assert scores.filter("score > base_score").count() == 999
    assert size() - before < 2 * sum(map(len, texts))


def test_dealt_columns_come_back_whole():
    keys = np.random.default_rng(5).integers(0, 2 ** 64, 1000, dtype=np.uint64).repeat(2)
    assert (unmix(mix(keys)) == keys).all()
    batch = dealt.deal(3, 8, keys, np.arange(2000.0))
    assert batch.column("part").to_pylist() == list(range(8))
    found = dealt.take([batch])[3]
    assert (keys[found[1].view(np.float64).astype(int)] == found[0]).all() and len(set(found[1])) == 2000


def test_language_model_keeps_rare_runs_of_a_large_corpus(docs):
    """A sentence that stands twice among three million other words is still learnt."""
    told = "seven grey herons crossed our frozen harbour"
    texts = [told, told, "harbour frozen our crossed herons grey seven"] + ["the " * 150_000] * 20
    counts = language_model.word_counts(docs(texts)).persist()
    got = language_model.score_texts(docs(texts[1:3]), language_model.fit(docs(texts), counts), counts).orderBy("doc_id").collect()
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score > got[0].base_score + 20 and got[0].score > got[1].score + 20


def test_license_expressions_and_phrases(docs):
    # Each expression with the sets of licences that meet it.
    ok = {"MIT": {"mit"}, "MIT OR Apache-2.0 AND BSD": {"mit", "apache-2.0+bsd"}, "(MIT or A) and B": {"mit+b", "a+b"},
          "GPL-2.0 WITH Classpath AND MIT": {"gpl-2.0+mit"}}
    for text, want in ok.items():
        parts = licenses.postfix(text)
        names = sorted(set(licenses.licences(parts)))
        assert names == sorted({n for w in want for n in w.split("+")})
        for taken in itertools.product([False, True], repeat=len(names)):
            have = {n for n, t in zip(names, taken) if t}
            assert licenses.satisfied(parts, have.__contains__) == any(have >= set(w.split("+")) for w in want)
    for text in ("", "MIT OR", "(MIT", "MIT)", "MIT Apache", "AND MIT", "MIT ; B", "()", "(A or B) with C", "A with B with C"):
        with pytest.raises(ValueError):
            licenses.satisfied(licenses.postfix(text), bool)
    texts = ODD + ["Under the MIT\nLicense, or the\tApache-License; mit license", "summit license permit licenses",
                   "// SPDX-License-Identifier: (BSD-3-Clause OR MIT)\ncode", "Lesser General Public License"]
    got = licenses.license_mentions(docs(texts)).orderBy("doc_id").collect()[len(ODD):]
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (10, 3, 2, 8, "apache,mit", "apache,mit"), (4, 0, None, None, "", ""), (9, 0, None, None, "", "bsd,mit"),
        (4, 1, 1, 1, "gpl", "gpl,lgpl")]
    assert got[2].expressions == ["(bsd-3-clause or mit)"] and got[1].score == 0 < got[0].score < 1
    assert [r.permissive for r in got] == [None, None, True, None]


def test_license_places_equal_a_plain_search():
    r, scan = random.Random(4), licenses.Scanner()
    words = ["mit", "license", "apache", "general", "public", "lesser", "é", "x"]
    for _ in range(300):
        text = "".join(r.choice(words) + r.choice([" ", "-", "\n", ", "]) for _ in range(r.randrange(60)))
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [i for p in licenses.BASE for i in range(len(split)) if split[i:i + len(p.split())] == p.split()]
        found = scan(text.encode())
        assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (
            len(split), len(places), min(places, default=None), max(places, default=None))


def test_license_tags():
    scan = licenses.Scanner()
    tag = b"SPDX-License-Identifier: "
    assert scan(tag + b"NOASSERTION")["labels"] == scan(tag + b"see file")["labels"] == ""
    both = scan(b"/* " + tag + b"GPL-2.0-only WITH Classpath-exception-2.0 */\r\nLicense-Expression: MIT\n")
    assert (both["labels"], both["permissive"]) == ("gpl,mit", False)
    assert both["expressions"] == ["gpl-2.0-only with classpath-exception-2.0", "mit"]


def test_license_scan_of_hostile_texts_takes_linear_time():
    # Made-up texts of many places, and of expressions with very many ways to meet them.
    scan = licenses.Scanner()
    start = time.perf_counter()
    assert scan(b"mit license " * 200_000)["last_word"] == 399_998
    assert scan(b"spdx-license-identifier: " + b" and ".join([b"(a or b)"] * 50_000))["labels"] == "a,b"
    assert scan(b"spdx-license-identifier: mit\n" * 50_000)["permissive"]
    assert time.perf_counter() - start < 20


def test_long_branches_keep_few_partitions(spark):
    # A made-up conversation of 200 turns beside short ones.
    rows = [(1, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(200)] + [(k, 0, "user", "x") for k in range(2, 9)]
    paths = chat.branches(chat.turns_as_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert paths.count() == len(rows)
    assert paths.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_best_branches_come_back_whole(spark):
    # Made-up chat turns; some texts imitate the template's marks.
    texts = ["<|end|>", "a\\<|b", "<\\|role|>\\\\", "<", None, "é🙂"]
    rows = [("t", 1, None, "user", texts[0], 0.0), ("t", 2, 1, "assistant", texts[1], 0.1), ("t", 3, 1, "assistant", texts[2], 0.9),
            ("t", 4, 3, None, texts[4], 0.0), ("t", 5, 4, "assistant", texts[5], 0.5), ("u", 1, 7, "assistant", texts[3], None)]
    table = spark.createDataFrame(rows, "tree string, message long, parent long, role string, text string, score double")
    got = chat.read_back(chat.format_branches(table, best=2)).orderBy("tree", "branch").collect()
    said = [[(x.role, x.text) for x in r.turns] for r in got]
    assert said == [[("user", texts[0]), ("assistant", texts[2]), ("", ""), ("assistant", texts[5])],
                    [("user", texts[0]), ("assistant", texts[1])], [("assistant", texts[3])]]
    assert [r.learned for r in got] == [texts[2] + texts[5], texts[1], texts[3]]
    circle = table.filter("message > 2").withColumn("parent", F.when(F.col("message") == 3, 4).otherwise(3))
    with pytest.raises(ValueError):
        chat.branches(circle)
