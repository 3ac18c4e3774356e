"""Spelling variants, collocations and url verdicts against plain versions; all texts and urls are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from retentio.llm import byte_words, phrases, spelling_variants, url_filter

SCHEMA = "doc_id long, text string, lang string, word string, n string"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TO_LOWER = str.maketrans(UPPER, UPPER.lower())
ODD_TEXTS = [None, "", " \t\n", "É×÷ÿ", "日本語 \U0001f600 naïve", "a", "..,;", "x" * 70_000, "Straße\x0bstraße\x0cSTRASSE", "one two" * 3]


def documents(spark, texts):
    """Documents with nulls, repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, lang, "extra", "extra") for i, (t, lang) in enumerate(texts)]
    rows += [(None, t, None, None, None) for t in ODD_TEXTS] + [(10**12 + i // 2, ODD_TEXTS[i // 2], "en", None, None) for i in range(2 * len(ODD_TEXTS))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Texts over few syllables, so that words resemble each other and phrases repeat."""
    rng = random.Random(7)
    words = ["".join(rng.choices(["ba", "kor", "ri", "É", "tu"], k=rng.randint(2, 5))) for _ in range(150)]
    out = []
    for i in range(120):
        picked = rng.choices(words, weights=[1 / (k + 1) for k in range(150)], k=150)
        sep = rng.choices([" ", "  ", "\t", ". ", "\n", ", "], weights=[12, 1, 1, 1, 1, 1], k=150)
        out.append(("".join(w + s for w, s in zip(picked, sep)) + ("New York City Hall " * 2).upper(), ["en", "de", None][i % 3]))
    return out


def plain_words(texts):
    counts = Counter(word.translate(TO_LOWER) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def plain_variants(counts):
    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]

    neighbours = {w: [v for v in counts if v != w and near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in neighbours.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(neighbours[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_equal_comparing_all_words(spark, texts):
    docs = documents(spark, texts)
    counts = {r["word"]: r["n"] for r in spelling_variants.word_counts(docs).collect()}
    assert counts == plain_words([r["text"] for r in docs.collect()])
    found = spelling_variants.group_variants(spelling_variants.word_counts(docs))
    assert found.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain_variants(counts) and len(rows) == len(counts)


def test_chains_of_variants_end_at_one_root(spark):
    # Equal letters in a row: taking out either gives the same neighbour, which counts once.
    counts = {"aaaaaa": 1, "aaaaaaa": 5, "aaaaaaaa": 25, "aaaaaaab": 125, "aaaaaaabb": 625, "aaaaaabb": 625, "zzzzzz": 3}
    found = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = {tuple(r) for r in found.collect()}
    assert rows == plain_variants(counts)
    assert ("aaaaaa", "aaaaaaa", "aaaaaaabb", 1, 1, 5) in rows


def plain_phrases(docs, least, top):
    f, n, out = Counter(), Counter(), defaultdict(list)
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(TO_LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, w[i : i + k]) for (lang, w), a in candidates.items() for k in range(2, len(w)) for i in range(len(w) - k + 1) if 100 * a >= 80 * f[lang, w[i : i + k]]}
    for (lang, w), a in candidates.items():
        if (lang, w) not in inside:
            score, _, left, right = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k, f[lang, w[:k]], f[lang, w[k:]]) for k in range(1, len(w)))
            out[lang].append((-score, -a, " ".join(w).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score) for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])}


def test_collocations_equal_counting_all_phrases(spark, texts):
    docs = documents(spark, texts)
    found = phrases.rank_collocations(docs, top=60)
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *[(c, "bigint") for c in ("a", "l", "r", "n", "score")]]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain_phrases([(r["lang"], r["text"]) for r in docs.collect()], 30, 60) and len(rows) == len(set(rows)) > 50


@pytest.mark.parametrize("dense", [1, phrases.DENSE])
def test_tiles_count_pairs_whichever_way(dense, monkeypatch):
    monkeypatch.setattr(phrases, "DENSE", dense)
    left, right = np.random.default_rng(1).zipf(1.3, (2, 5000)) % 5000
    *pairs, number = phrases.count_pairs(left, right)
    want = Counter(zip(left.tolist(), right.tolist()))
    assert dict(zip(zip(pairs[0].tolist(), pairs[1].tolist()), pairs[2].tolist())) == want
    assert (pairs[0][number] == left).all() and (pairs[1][number] == right).all()


def test_words_stop_at_text_ends_whatever_the_block_size(monkeypatch):
    monkeypatch.setattr(byte_words, "BLOCK_BYTES", 5)
    batch = pa.record_batch({"text": pa.array(["AB", "cd", None, "", "x" * 9, "e f", "g"])})
    blocks = [byte_words.find_words(b["text"], lambda data: data != 32) for b in byte_words.text_blocks(batch)]
    assert [b.words.take(pa.array(b.codes)).to_pylist() for b in blocks] == [[b"ab", b"cd"], [b"x" * 9], [b"e", b"f", b"g"]]
    assert blocks[0].text.tolist() == [0, 1] and blocks[2].text.tolist() == [0, 0, 1]


URLS = [
    None, "", "no scheme", "http://", "HTTP://Www.Example.COM/en/a?b#c", "http://example.com/en/", "http://a.example.com/en/x", "http://example.com", "http://example.com/de#/en/",
    "ftp://x.net/fr/://y", "http://x.net?/es/", "http://notexample.com/en/", "http://com/", "http://poor.org/1", "http://poor.org/1", "http://ÄB.org/\n/es/", "http://fine.org/", "http://new.poor.org/",
]


def plain_rule(url):
    rest = (url or "").split("://", 1)
    host, path = re.match("([^/?#]*)([^?#]*)", rest[1]).groups() if len(rest) == 2 else ("", "")
    host = host.translate(TO_LOWER)
    fits = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *max(fits, default=(0, None, None))[1:])


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame([(i, u, "extra", "extra") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    outcomes = [("http://poor.org/", 1)] * 40 + [("http://fine.org/", 0)] * 400 + [("http://poor.org/", None), (None, 1), ("http://example.com/", 1)]
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, spark.createDataFrame(outcomes, "url string, poor int")).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain_rule(url)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule), url
        assert found[i]["verdict"] == (verdict or ("block" if host == "poor.org" else "allow")), url


def test_reputation_shrinks_small_hosts_towards_their_domain(spark):
    bad, good = [f"http://a{i}.bad.org/" for i in range(20)], [f"http://a{i}.good.org/" for i in range(20)]
    rows = [(u, int(k < 9)) for u in bad for k in range(10)] + [(u, int(k < 1)) for u in good for k in range(10)]
    rows += [("http://one.bad.org/", 0), ("http://one.good.org/", 1)]
    found = {r["host"]: r for r in url_filter.host_reputation(spark.createDataFrame([("http://unseen.bad.org/",)], "url string"), spark.createDataFrame(rows, "url string, poor int")).collect()}
    assert found["one.bad.org"]["share"] > 0.7 > 0.3 > found["one.good.org"]["share"]
    assert found["unseen.bad.org"]["n"] == 0 and found["unseen.bad.org"]["share"] > 0.7
    assert all(r["least_share"] < r["share"] for r in found.values())


def test_registered_domains(spark):
    hosts = {"a.b.co.uk": "b.co.uk", "co.uk": "co.uk", "xco.uk": "xco.uk", "1.2.3.4": "1.2.3.4", "me@x.com:80": "x.com", "localhost": "localhost", "m.x.io": "x.io"}
    found = url_filter._with_domain(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {r["host"]: r["domain"] for r in found} == hosts


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling_variants.group_variants(spelling_variants.word_counts(docs)).count() == 0
    assert phrases.rank_collocations(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, url_filter.page_outcomes(pages)).count() == 0


def test_registered_functions_read_their_tables(spark, tmp_path):
    docs = [(i, "salted water, salted water. " * 20 + "saltedd water", None) for i in range(5)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    pages = [(1, "http://x.org/", "#" * 50), (2, "http://net/es/", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert [tuple(r)[:3] for r in phrases.corpus_collocations(spark, str(tmp_path)).collect()] == [("und", 1, "salted water")]
    assert [tuple(r) for r in url_filter.page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()][1] == (2, "net", "/es/", "net/es/", "block")
