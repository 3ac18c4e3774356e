"""Corpus operators on small tables; all texts, keys and passages here are made up for the tests."""

import random
from io import BytesIO
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retentio.llm import curve_shards, decontamination, language, licenses, near_duplicates, packing, quality, secret_scan, token_store, web_archive
from retentio.llm.components import connected_components
from retentio.llm.stored import new_folder
from retentio.llm.tokens import Encoder, default_tokenizer
from retentio.llm.wordscan import scan, windows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = "ba ko ri tu me san del vor pli gra".split()


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def table(spark, rows):
    """Documents with an extra column whose name an operator might want to use itself."""
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
    return spark.createDataFrame(rows, SCHEMA).withColumn("label", F.lit("extra")).withColumn("row_key", F.lit("extra"))


def odd_rows():
    return [(None, None, None, None), (None, "", "en", "a"), (1, None, "en", None), (2, "!!!", "en", "a"), (2, "!!!", "en", "a"), (3, "x", None, "b"), (3, "y", "en", "b")]


def test_word_windows_ignore_case_and_stay_inside_texts():
    block = next(scan(["Ab cd, EF", None, "ab CD ef gh"]))
    assert np.diff(block.bounds).tolist() == [3, 0, 4]
    assert (block.hashes[:3] == block.hashes[3:6]).all()
    found, owner, _ = windows(block.hashes, block.bounds, 3)
    assert owner.tolist() == [0, 2, 2] and found[0] == found[1] != found[2]
    assert windows(block.hashes, block.bounds, 4)[1].tolist() == [0, 2]


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1
    assert len({found[i] for i in range(100, 140)}) == 1
    assert found[0] != found[100]


def plain_similarity(a, b):
    grams = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
    return len(grams[0] & grams[1]) / len(grams[0] | grams[1])


def test_near_copies_share_a_class(spark):
    texts = [sentence(i, 200) for i in range(30)]
    near = []
    for i, t in enumerate(texts[:20]):
        words = t.split()
        words[60 + i] = "changed"
        near.append(" ".join(words))
        assert plain_similarity(t, near[-1]) > 0.9
    rows = [(i, t, "en", "a") for i, t in enumerate(texts + near + texts[:3])] + [(100 + i, *r[1:]) for i, r in enumerate(odd_rows())]
    docs = table(spark, rows)
    classes = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    for i in range(20):
        assert classes[30 + i] == classes[i] == (i, 3 if i < 3 else 2)
    assert all(classes[i] == (i, 1) for i in range(20, 30))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.where("doc_id < 100").collect()} == set(range(30))
    assert kept.where("text = '!!!'").count() == 1


def test_a_large_group_of_near_copies_is_one_class(spark):
    base = sentence(1, 150).split()
    copies = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(150)]
    found = near_duplicates.near_duplicate_classes(table(spark, [(i, t, "en", "a") for i, t in enumerate(copies)]))
    assert found.select("class_id").distinct().count() == 1


def test_pairs_are_found_within_a_family_of_similar_texts(spark):
    """Each text has one near copy; all others resemble it just too little, but share its buckets."""
    base, texts = sentence(1, 240).split(), []
    for i in range(40):
        at = random.Random(1600 + i).sample(range(5, 235, 5), 6)
        for own in (at[2:4], at[4:]):
            words = list(base)
            for j in (*at[:2], *own):
                words[j] = f"new{i}x{j}"
            texts.append(" ".join(words))
    assert all((plain_similarity(texts[i], texts[j]) > 0.8) == (i // 2 == j // 2) for i in range(80) for j in range(i))
    found = near_duplicates.near_duplicate_classes(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {i: i // 2 * 2 for i in range(80)}


def test_a_family_of_edited_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Every text has six edits, each shared with one other text, so no two are near copies, though they share buckets."""
    base, n = sentence(1, 240).split(), 92
    texts = [list(base) for _ in range(n)]
    for i in range(n):
        for apart in (1, 2, 3):
            for text in (texts[i], texts[(i + apart) % n]):
                text[5 + 5 * ((11 * i + 5 * apart) % 46)] = f"new{i}x{apart}"
    texts = [" ".join(words) for words in texts]
    compared, verified = [], near_duplicates._verified

    def count(texts, pairs, *rest):
        compared.append(pairs.count())
        return verified(texts, pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_verified", count)
    found = near_duplicates.near_duplicate_classes(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]))
    assert found.select("class_id").distinct().count() == n
    assert max(plain_similarity(texts[i], texts[j]) for i in range(n) for j in range(i)) < 0.79
    assert len(compared) == 2 and compared[1] <= 3 * n


def test_leaks_are_found_also_with_other_values(spark):
    item = "Every week the farmer Anna sells 12 kg of apples to Bert , and Anna keeps 3 kg of pears for the winter market"
    changed = item.replace("Anna", "Olga").replace("12", "40").replace("Bert", "Ivan")
    fill = sentence(5, 60)
    docs = table(spark, [(1, f"{fill}. {item}. {fill}", "en", "a"), (2, f"{fill}. {changed}. {fill}", "en", "a"), (3, fill, "en", "a"), (4, " ".join(item.split()[:7]), "en", "a"), *odd_rows()[:3]])
    bench = spark.createDataFrame([(9, item), (10, None), (11, ""), (12, "short one")], "item_id long, text string")
    kept = decontamination.drop_leaked(docs, bench)
    assert kept.columns == docs.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 3, 4]
    leaks = {r["words"] for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert min(leaks) >= 13
    assert decontamination.benchmark_leaks(docs.limit(0), bench).count() == 0 == decontamination.benchmark_leaks(docs, bench.limit(0)).count()


def leaked_ids(docs, item):
    leaks = decontamination.benchmark_leaks(docs, docs.sparkSession.createDataFrame([(1, item)], "item_id long, text string"))
    return {r["doc_id"] for r in docs.select("doc_id", F.xxhash64("doc_id", "text").alias("hash")).join(leaks, F.col("hash") == leaks["row_key"]).collect()}


def test_items_made_of_numbers_are_found_by_their_values(spark):
    item = "12 + 30 = 42 , 7.50 + 8.25 = 15.75 , 3 dollars 50 cents and 2 euros , 81 / 9 = 9 , 6 * 7 = 42"
    fill = sentence(5, 30)
    others = [item.replace("12", "13").replace("30", "31").replace("9", "8").replace("50", "60").replace("6", "5").replace("2 e", "4 e"), sentence(6, 30)]
    docs = table(spark, [(i, f"{fill}. {t}. {fill}", "en", "a") for i, t in enumerate([item, *others])])
    assert leaked_ids(docs, item) == {0}


def test_short_items_are_found_inside_texts(spark):
    item = "Which river flows through old Vienna?"
    fill = sentence(5, 30)
    texts = [f"{fill} which river flows through old Vienna {fill}", item, item.replace("Vienna", "Prague") + fill, "Which river flows through", fill]
    docs = table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    assert leaked_ids(docs, item) == {0, 1}
    assert leaked_ids(docs, "Which river flows through") == {3}


def test_changed_names_that_open_sentences_are_found(spark):
    item = "Anna has 5 red apples. Anna gives 2 to Ben. Ben eats one at home. Anna buys 3 more pears. How many are left?"
    changed = item.replace("Anna", "Tom").replace("Ben", "Max").replace("5", "7")
    fill = sentence(5, 30)
    assert leaked_ids(table(spark, [(i, f"{fill}. {t} {fill}", "en", "a") for i, t in enumerate([item, changed, fill])]), item) == {0, 1}


def test_changed_names_must_follow_one_mapping(spark):
    item = "when Anna calls then Anna waits until Anna hears that Anna wins and then Anna sleeps"
    names = ["Olga", "Ivan", "Dora", "Emil", "Rosa"]
    mixed = item
    for name in names:
        mixed = mixed.replace("Anna", name, 1)
    docs = table(spark, [(1, item.replace("Anna", "Olga"), "en", "a"), (2, mixed, "en", "a")])
    leaks = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("hash")).join(leaks, F.col("hash") == leaks["row_key"])
    assert [r["doc_id"] for r in rows.collect()] == [1]


def test_languages_are_told_apart_on_held_out_rows(spark):
    words = {"xa": "der und nicht schon fest haus".split(), "xb": "le des une pour avec maison".split(), "xc": "the and with from house that".split()}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k, "a") for i in range(120) for k in words]
    model = language.fit_language_model(table(spark, rows + odd_rows()[:1]))
    assert [model.predict([" ".join(rng.choices(words[k], k=8))])[0][0] for k in words] == list(words)
    lang, score = model.predict([None, "", "123 !?", "THE HOUSE"])
    assert lang[:3] == ["und"] * 3 and score[:3].tolist() == [0, 0, 0] and lang[3] == "xc" and 0 < score[3] <= 1
    docs = table(spark, odd_rows() + [(5, "the house and that", "xc", "a")])
    assert 5 in [r["doc_id"] for r in language.keep_known_languages(docs, model).collect()]
    empty = language.fit_language_model(docs.limit(0))
    assert empty.predict(["the house"])[0] == ["und"]


def test_secrets_are_masked_and_numbers_stay(spark):
    rng = random.Random(1)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'{sentence(i, 5)} token = "{h}" {sentence(i, 3)} {rng.randrange(10**15, 10**16)}', "en", "a") for i, h in enumerate(hexes)]
    docs = table(spark, rows + [(70 + i, *r[1:]) for i, r in enumerate(odd_rows())])
    found = secret_scan.scan_secrets(docs).collect()
    assert {r["finding"] for r in found if r["is_secret"]} == set(hexes)
    cleaned = secret_scan.remove_secrets(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert all(texts[i] == t.replace(h, secret_scan.MASK) for (i, t, *_), h in zip(rows, hexes, strict=True))
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_every_assigned_value_is_a_candidate(spark):
    """Short, without digits, with odd characters, in quotes with spaces, and very long; all made up."""
    values = {
        'password = "Tr0ub4dor"': "Tr0ub4dor",
        'secret: "correct-horse-battery"': "correct-horse-battery",
        "pwd=hunter2!forest99": "hunter2!forest99",
        "db_password: 'four plain words here'": "four plain words here",
        "API_KEY=" + "x" * 500 + "7": "x" * 500 + "7",
    }
    rows = [(i, f"{sentence(i, 9)} {t} {sentence(i, 3)}", "en", "a") for i, t in enumerate(values)] + [(9, "the total: 12 apples, a = b", "en", "a")]
    found = {r["doc_id"]: r["finding"] for r in secret_scan.candidate_findings(table(spark, rows)).collect()}
    assert found == dict(enumerate(values.values()))


def test_reviewed_findings_correct_what_the_rules_take_for_secrets(spark):
    """Made-up tokens: checksums in upper case pass the rules, but reviewers know them as harmless."""
    rng = random.Random(5)
    rows, harmless = [], set()
    for i in range(120):
        value = "".join(rng.choices("0123456789abcdef", k=40))
        if i % 2:
            value = value.upper()
            harmless.add(value)
        rows.append((i, f'{sentence(i, 9)} token = "{value}" {sentence(i, 3)}', "en", "a"))
    docs = table(spark, rows)
    by_rules = {r["finding"] for r in secret_scan.scan_secrets(docs).where("is_secret").collect()}
    reviewed = spark.createDataFrame([(i, t.split('"')[1], 1 - i % 2) for i, t, *_ in rows[:80]], "doc_id long, finding string, label int")
    found = {r["doc_id"] for r in secret_scan.scan_secrets(docs, reviewed=reviewed).where("is_secret").collect()}
    assert harmless <= by_rules and found == set(range(0, 120, 2))


def test_repeated_words_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(60)] + ["a\n\na\nb", "   ", None]
    found = quality.text_measures(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    for r in found:
        w = (texts[r["doc_id"]] or "").split()
        three = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        assert (r["n_words"], r["n_repeat_words"]) == (len(w), len({i + j for i, x in enumerate(three) if three.count(x) > 1 for j in range(3)}))
    assert {r["doc_id"]: r["n_dup_lines"] for r in found}[60] == 1


def test_quality_limits_follow_the_group(spark):
    rows = [(i, sentence(i, 80), "en", "a") for i in range(300)] + [(900, " ".join(w + "$$$" for w in sentence(1, 80).split()), "en", "a"), (901, "few words", "en", "a"), (902, None, None, None)]
    kept = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judge_quality(table(spark, rows)).collect()}
    assert sum(k for _, k in kept.values()) >= 297
    assert (kept[900], kept[901], kept[902]) == ((False, False), (True, False), (True, False))


def test_the_same_text_passes_in_one_group_and_fails_in_another(spark):
    """A source of code-like texts has symbols in all of them; elsewhere so many are an outlier."""
    marked = lambda i, n: " ".join(w + "$" * (j % 10 < n) for j, w in enumerate(sentence(i, 80).split()))
    rows = [(i, sentence(i, 80), "en", "prose") for i in range(2400)] + [(5000 + i, marked(i, i % 8), "en", "code") for i in range(400)]
    rows += [(9000, marked(1, 6), "en", "prose"), (9001, marked(1, 6), "en", "code")]
    docs = table(spark, rows)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs).where("doc_id >= 9000").collect()}
    assert kept == {9000: False, 9001: True}
    assert quality.judge_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(spark, dimensions, bits):
    cells = spark.range(1 << bits * dimensions).select(F.array(*[F.expr(f"int(shiftright(id, {bits * d}) & {(1 << bits) - 1})") for d in range(dimensions)]).alias("cell"))
    found = cells.withColumn("at", F.expr(curve_shards.hilbert_index("cell", dimensions, bits))).orderBy("at").collect()
    assert [r["at"] for r in found] == list(range(len(found)))
    assert all(sum(abs(x - y) for x, y in zip(a["cell"], b["cell"], strict=True)) == 1 for a, b in zip(found[:-1], found[1:], strict=True))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, sentence(i % 7, 5), "en" if i % 3 else None, f"s{i % 5}") for i in range(250)] + odd_rows()
    found = curve_shards.shard_documents(table(spark, rows)).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == len(rows) and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_long_source_names_keep_their_order_on_the_curve(spark):
    """Names that differ only at the end, one of them with a third of all rows, and some without a name."""
    source = lambda i: None if i % 50 == 0 else f"https://site{0 if i % 3 == 0 else i % 8}.example.org/feed"
    rows = [(i, sentence(i % 9, 5), "en", source(i)) for i in range(2400)]
    docs = table(spark, rows)
    found = curve_shards.shard_documents(docs, ("source",), 8).join(docs.select("doc_id", "source"), "doc_id").collect()
    by_rank = [r["source"] or "" for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert by_rank == sorted(by_rank) and len(by_rank) == 2400
    assert curve_shards.shard_documents(docs.limit(0)).count() == 0


def test_licenses_need_the_right_wording(spark):
    text = "intro\nlicensed under the Apache license, version 2.0\nLicensed under the Beta License, Version 2.0.\nOur license to operate was renewed"
    found = licenses.find_licenses(table(spark, [(1, text, "en", "a"), *odd_rows()])).collect()
    assert [(r["doc_id"], r["line"], r["license"]) for r in found] == [(1, 1, "Apache-2.0")]
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES)
    assert all(list(matcher.notices(t))[0].license == name for name, texts in licenses.TEMPLATES.items() for t in texts)


def test_licenses_are_found_inside_prose_and_across_lines(spark):
    """Also as comments in code, with holders named, several in one text, and next to a very long text."""
    cases = [(name, " ".join(t.split()).replace("___", "Some Holder")) for name, texts in licenses.TEMPLATES.items() for t in texts]
    wrapped = lambda t: " ".join(f"\n * {w}" if i % 8 == 7 else w for i, w in enumerate(t.split()))
    fill = sentence(1, 70)
    rows = [(i, f"{fill} {form(t)} {fill}", "en", "a") for i, (_, t) in enumerate(cases) for form in (str, wrapped)]
    rows.append((900, "\n".join(t for _, t in cases) + "\n" + sentence(2, 30_000), "en", "a"))
    found = {}
    for r in licenses.find_licenses(table(spark, rows)).orderBy("doc_id", "line").collect():
        found.setdefault(r["doc_id"], []).append(r["license"])
    assert found == {i: [name] * 2 for i, (name, _) in enumerate(cases)} | {900: [name for name, _ in cases]}


def test_licenses_of_another_version_or_family_are_told_apart():
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES)
    names = lambda t: [n.license for n in matcher.notices(t)]
    assert names("under the GNU Affero General Public License, version 3, or the GNU General Public License, version 2") == ["AGPL-3.0", "GPL-2.0"]
    assert names("Apache License, Version 1.1. The license fee of the Beta License is due. Copyright 2020 by nobody") == []


def test_cached_encoding_equals_the_tokenizer():
    encode = Encoder(default_tokenizer())
    texts = ["a  b", " a", "a ", "a \n b", "x\n\ny z.", "it's, 's 's.", "<|endoftext|> a<|endoftext|>. b", "\n", "a\tb \tc", "w\n n", "é à  ü.", "12 3,4 5.6.", "日本 語。 a"]
    for text in texts + [sentence(i, 50) + "." for i in range(20)] + texts:
        assert encode(text) == np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_elias_fano_returns_every_value():
    rng = np.random.default_rng(1)
    for values in ([], [0], [0, 0, 0], [5, 5, 10**12], np.cumsum(rng.integers(0, 5000, 2000)), np.r_[np.zeros(700, int), 10**9 + np.arange(700)]):
        coded = token_store.EliasFano.from_bytes(token_store.EliasFano.encode(np.array(values)).to_bytes())
        assert coded.values().tolist() == list(values)
        assert [coded.select(i) for i in range(len(values))] == list(values)


def test_token_files_give_back_all_ids(spark):
    rows = [(i, sentence(i, i % 40), "en", "a") for i in range(-20, 60)] + odd_rows()
    folder = new_folder(spark, "tokens-test")
    files = token_store.write_token_files(table(spark, rows), folder, default_tokenizer())
    found = token_store.read_token_files(files, folder).orderBy("start").collect()
    encode = Encoder(default_tokenizer())
    want = sorted((-(10**9) if i is None else i, crc32(encode(t) + bytes(4)), len(encode(t)) // 4 + 1) for i, t, *_ in rows)
    assert sorted((-(10**9) if r["doc_id"] is None else r["doc_id"], r["ids_crc32"], r["n_tokens"]) for r in found) == want
    ids = [r["doc_id"] for r in found]
    assert ids[:2] == [None, None] and ids[2:] == sorted(ids[2:])
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()


def test_packed_pieces_cover_each_document_once(spark):
    rows = [(i, sentence(i, i * 7 % 300), "en", "a") for i in range(200)] + [(1000, sentence(1, 3000), "en", "a")]
    pieces = packing.pack_documents(table(spark, rows).repartition(5), default_tokenizer(), size=256).collect()
    encode, by_doc, by_sequence = Encoder(default_tokenizer()), {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for doc_id, text, *_ in rows:
        ids, at = encode(text) + bytes(4), 0
        for p in sorted(by_doc[doc_id], key=lambda p: p["start"]):
            assert p["start"] == at and p["ids_crc32"] == crc32(ids[4 * at : 4 * (at := at + p["length"])])
        assert at == len(ids) // 4 == p["doc_tokens"]
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert sum(p["length"] for p in own) <= 256
    assert sum(p["length"] for p in pieces) > 0.93 * 256 * len(by_sequence)
    assert packing.pack_documents(table(spark, odd_rows()), default_tokenizer()).count() == len(odd_rows())


def test_archives_give_back_pages_from_any_split(spark):
    rows = [(i, f"http://h/{i}", sentence(i % 30, 400)) for i in range(60)] + [(70, None, None), (71, "u", ""), (None, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_folder(spark, "archives-test")
    files = web_archive.write_archives(pages, folder)
    whole = web_archive.read_archives(files, folder).collect()
    split = web_archive.read_archives(files, folder, range_bytes=777).collect()
    assert len(whole) == len(rows) and sorted(whole, key=str) == sorted(split, key=str)
    by_id = {r["record_id"]: r for r in whole}
    for i, _, html in rows[:62]:
        r, payload = by_id[f"<urn:page:{i}>"], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), web_archive.payload_digest(payload))
        first = i - 30 if 30 <= i < 60 else 70 if i == 71 else None
        assert (r["record_type"], r["refers_to"]) == (("revisit", f"<urn:page:{first}>") if first is not None else ("response", None))
        assert first is not None or bytes(r["payload"]) == payload


def test_chance_magic_bytes_do_not_start_a_record():
    record = web_archive._record(1, "u", b"x", None, False)
    junk = b"\x1f\x8b\x08\x00junk" + web_archive.zlib.compress(b"no archive") + b"\x1f\x8b"
    found = list(web_archive.members(pa.PythonFile(BytesIO(junk + record + record), "r"), 1, 10**6))
    assert [at for at, _ in found] == [len(junk), len(junk) + len(record)]


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    tell = {"xa": ["sch", "ung"], "xb": ["eau", "oux"]}
    text = lambda k: " ".join(rng.choice(SYLLABLES) + rng.choice(tell[k]) + rng.choice(SYLLABLES) for _ in range(60))
    rows = [(i, text(k), k, "a") for i, k in enumerate(["xa", "xb"] * 40)]
    leak = "one " + text("xa")
    rows += [(90, rows[0][1], "xa", "a"), (91, leak, "xa", "a"), (92, "123 456", "xa", "a"), (93, None, None, None)]
    spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert found == set(range(80))
