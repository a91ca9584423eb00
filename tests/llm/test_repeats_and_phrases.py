"""Repeated passages and phrases against brute force, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from floorline.llm import phrases, substring_dedup


def repeats_by_hand(rows, window):
    """``(doc_id, n_words, n_removed, kept)`` per row, one window at a time."""
    first = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    windows = lambda words: (tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    for doc_id, words in split:
        for run in windows(words) if doc_id is not None else ():
            first[run] = min(first.get(run, doc_id), doc_id)
    result = []
    for doc_id, words in split:
        gone = set()
        for i, run in enumerate(windows(words)) if doc_id is not None else ():
            if first[run] < doc_id:
                gone.update(range(i, i + window))
        result.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(result, key=str)


def passage_rows():
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice("abcdefghij") + draw.choice("klmnop") for _ in range(n))
    shared, other = prose(30), prose(13)
    rows = [(i, f"{prose(draw.randrange(40))} {shared if i % 3 else other}\t{prose(draw.randrange(40))}") for i in range(40)]
    rows += [(100 + i, rows[7][1]) for i in range(20)]  # copies
    rows += [(3, prose(20)), (3, other), (None, shared), (None, None), (200, None), (201, ""), (202, " \n"), (203, "short"),
             (204, f"{shared} {shared}"), (205, shared.replace(" ", " ", 1)), (206, f"\n\n{shared}\n"), (-5, other), (207, prose(60_000))]
    return rows


@pytest.mark.parametrize("crowded, at_once", [(substring_dedup.CROWDED, substring_dedup.STRINGS_AT_ONCE), (2, 5)])
def test_words_of_windows_seen_in_smaller_documents_go(spark, scratch, monkeypatch, crowded, at_once):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    monkeypatch.setattr(substring_dedup, "STRINGS_AT_ONCE", at_once)
    rows = passage_rows()
    spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, bucket int, starts int").write.parquet(f"{scratch}/t")
    found = substring_dedup.remove_repeats(spark.read.parquet(f"{scratch}/t")).select("doc_id", "n_words", "n_removed", "kept")
    assert sorted(map(tuple, found.collect()), key=str) == repeats_by_hand(rows, 13)


def test_no_documents_no_repeats(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def phrases_by_hand(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, seen in counts.items():
        frequent = {p: n for p, n in seen.items() if len(p) > 1 and n >= 30}
        absorbed = {p[i:i + size] for p, n in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                    if 100 * n >= 80 * seen[p[i:i + size]]}
        ranked = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


def phrase_rows():
    draw = random.Random(9)
    stock = ["New York city Hall", "of the", "by and large", "é à", " x y", "one two three four five", "x, y"]
    text = lambda: "".join(draw.choice(stock + list("abcdef")) + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(60))
    rows = [(draw.choice(["en", "de", None, "und"]), text()) for _ in range(300)]
    return rows + [("fr", "rare words only"), ("fr", None), ("", ""), (None, None), ("en", "long " * 50_000)]


@pytest.mark.parametrize("top, frontier", [(2000, 4000), (12, 3)])
def test_each_language_gets_its_strongest_phrases(spark, monkeypatch, top, frontier):
    monkeypatch.setattr(phrases, "FRONTIER", frontier)
    rows = phrase_rows()
    df = spark.createDataFrame([(*row, 7, 8) for row in rows], "lang string, text string, n int, phrase int")
    assert sorted(map(tuple, phrases.mine_phrases(df, top).collect())) == phrases_by_hand(rows, top)


def test_products_beyond_64_bits_stay_exact(spark):
    a, l, r = 9 * 10 ** 17, 10 ** 18 + 7, 10 ** 18 + 1
    score = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._score(*map(phrases.F.col, "alr"))).first()[0]
    assert score == 2_000_000 * a // (l + r)


def test_no_documents_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
