import random
import re

from zonal.llm import similarity
from zonal.llm.similarity import one_of_each_group, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts):
    """Groups by comparing every pair of texts."""
    sets = []
    for t in texts:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_matches_comparison_of_all_pairs(docs):
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "one", "One", "one two", "a b c d", "A b  c d", "a b c d e", "é à", "é à"]
    for _ in range(12):  # families of edited copies, some longer, some cut
        base = r.choices(words, k=r.choice((8, 40, 120, 300)))
        for _ in range(r.choice((2, 5, 30))):
            w = list(base)
            for _ in range(r.randrange(8)):
                w[r.randrange(len(w))] = r.choice(words)
            texts.append(" ".join(w[r.choice((0, 0, 3)):] + r.choices(words, k=r.choice((0, 0, 9)))))
    shared = " ".join(r.choices(words, k=60))  # a passage that many texts carry
    texts += [shared + " " + " ".join(r.choices(words, k=r.choice((5, 15, 25, 60)))) for _ in range(60)]
    texts += texts[20:40]
    r.shuffle(texts)
    for bits in (21, 4):  # a coarse order of shingles changes no result
        got = sorted(map(tuple, similar_groups(docs(texts, name=["x"] * len(texts)), bucket_bits=bits).collect()))
        assert got == expected(texts)


def test_keeps_one_of_each_group(docs):
    long = "word " * 3 + " ".join(map(str, range(3000)))
    table = docs([long, "another text of six words", long + " end", None, None])
    assert [r.doc_id for r in one_of_each_group(table).orderBy("doc_id").collect()] == [0, 1, 3, 4]


def test_empty_table(docs):
    assert similar_groups(docs([])).collect() == []


def test_groups_answer_for_their_members(docs, monkeypatch):
    """Many copies of one text, changed to different degrees: most are not linked with each other,
    still few pairs have to be compared."""
    compared = []
    real = similarity._linked
    monkeypatch.setattr(similarity, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or real(pairs, *rest))
    r = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    base = r.choices(words, k=150)
    texts = []
    for _ in range(500):
        w = list(base)
        for _ in range(r.randrange(10)):
            w[r.randrange(150)] = r.choice(words)
        texts.append(" ".join(w))
    assert sorted(map(tuple, similar_groups(docs(texts)).collect())) == expected(texts)
    assert sum(compared) <= 20 * len(texts)
