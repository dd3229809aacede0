"""Corpus operators against plain Python on small tables with odd rows.

All texts, keys and pages here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerlens.llm import (
    byte_bpe, exact_dedup, language_id, lattice_lm, line_dedup, near_dup, secret_scan, site_style,
    warc)

DOCS = "doc_id long, text string, lang string, source string, kept string, key string, id long"
WORDS = "ra lo mi den tor kel vas nim pol sut".split()


def prose(seed, size):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(WORDS, k=draw.randint(1, 3))) for _ in range(size))


def documents(spark, texts, langs=None):
    """Documents with columns whose names clash with those the operators make."""
    rows = [(k, text, langs[k] if langs else "aa", None, "x", None, 7) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "One", "one", "É", "é", "x" * 5000, prose(1, 300), prose(1, 300).upper(), "\x1c​ 🙂"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def lower(text):
    return (text or "").encode().lower()


def test_exact_groups(spark):
    found = exact_dedup.duplicate_groups(documents(spark, ODD + ODD[3:6])).collect()
    texts = ODD + ODD[3:6]
    assert len(found) == len(texts)
    for row in found:
        same = [k for k, x in enumerate(texts) if lower(x) == lower(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert bytes(row.digest) == hashlib.sha256(lower(texts[row.doc_id])).digest()
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0


def test_exact_groups_survive_a_full_filter(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BITS_PER_ROW", 0)
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_POWER", 3)
    found = exact_dedup.duplicate_groups(documents(spark, [f"text {k % 40}" for k in range(50)]))
    assert found.filter("group_size = 2").count() == 20 and found.filter("kept").count() == 40


def test_cuckoo_filter_gives_back_what_it_took():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 4000, np.uint64)
    cuckoo = line_dedup.CuckooFilter.sized_for(500)
    cuckoo.add(keys)
    assert cuckoo.overflow and cuckoo.contains(keys).all()
    cuckoo.remove(keys)
    assert not cuckoo.overflow and not cuckoo.slots.any()


def test_repeated_lines_and_reversal(spark):
    shared = "This line stands in more documents than it should, by far."
    texts = [f"{prose(k, 20)}\n {shared.upper() if k % 2 else shared}\t\nshort" for k in range(7)] + [None, shared]
    docs = documents(spark, texts)
    index = line_dedup.build_index(docs)
    rows = {x.doc_id: x for x in line_dedup.drop_repeated_lines(docs, index).collect()}
    assert rows[8].text == shared and rows[7].n_lines == 1 and rows[7].text == ""
    for k in range(7):
        assert rows[k].text == f"{prose(k, 20)}\nshort" and rows[k].n_dropped == 1

    # Four documents fewer leave four holders: the line is no longer shared by enough.
    fewer = line_dedup.remove_documents(index, docs.filter("doc_id < 4"))
    assert line_dedup.drop_repeated_lines(docs, fewer).filter("n_dropped > 0").count() == 0
    again = line_dedup.add_documents(fewer, docs.filter("doc_id < 4"))
    same = lambda x: sorted((bytes(r.key), r.n_docs, r.last_id) for r in x.counts.collect())
    assert same(again) == same(index)
    assert line_dedup.drop_repeated_lines(docs, again).filter("n_dropped > 0").count() == 7


def test_signatures_within_the_distance_share_a_key():
    draw = np.random.default_rng(5)
    bound = near_dup.distance_bound(0.85)
    for _ in range(50):
        pair = np.repeat(draw.integers(0, 65536, (1, near_dup.SYMBOLS)), 2, axis=0).astype(np.uint16)
        pair[1, draw.choice(near_dup.SYMBOLS, bound, replace=False)] += 1
        keys = near_dup.chunk_keys(pair, bound)
        assert np.intersect1d(keys[0], keys[1]).size


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD)
    for seed in range(6):
        words = prose(seed, 120).split()
        for k in range(8):
            copy = list(words)
            for at in random.Random(seed * 100 + k).sample(range(120), k):
                copy[at] = f"new{k}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = lower(text).split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 85 * len(left | right):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if x == old else x for x in component]
    found = near_dup.near_duplicate_groups(documents(spark, texts), words=3, similarity=0.85).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == \
        {k: (len(sets[k]), component[k]) for k in range(len(texts))}


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    chances = np.array([0.3, 0.2, 0.2, 0.1, 0.2])

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(x):]) for x, p in zip(pieces, chances) if word.startswith(x))

    words = [b"a", b"abab", b"bababa", b"abaabab" * 3]
    longer = lattice_lm.PieceLattice([b"x", b"x" * 40], np.log([0.5, 0.5]))
    assert np.allclose(np.exp(longer.log_probabilities([b"x" * 40])), 0.5 + 0.5 ** 40)
    lattice = lattice_lm.PieceLattice(pieces, np.log(chances))
    assert np.allclose(np.exp(lattice.log_probabilities(words)), [total(x) for x in words])
    counts = lattice.expected_counts([b"ab"])
    assert np.allclose(counts, np.array([0.06, 0.06, 0.2, 0, 0]) / 0.26)


def test_text_scores(spark, ranks):
    docs = documents(spark, ODD).selectExpr("*", "doc_id % 2 = 0 as train")
    rows = {x.doc_id: x for x in lattice_lm.score_texts(docs, ranks, "train").collect()}
    assert set(rows) == set(range(len(ODD)))
    for k, text in enumerate(ODD):
        assert rows[k].n_tokens == len(lower(text).split()) + 1 and rows[k].score <= 0
    assert lattice_lm.score_texts(docs.limit(0), ranks, "train").count() == 0


def test_language_of_unseen_texts(spark):
    spell = {"aa": str, "bb": lambda x: x.replace("a", "u").replace("o", "ei")}
    texts = [spell[("aa", "bb")[k % 2]](prose(k, 40)) for k in range(80)]
    models = language_id.train(documents(spark, texts, [("aa", "bb")[k % 2] for k in range(60)] + [None] * 20))
    found = {x.doc_id: x for x in language_id.identify(documents(spark, texts + [None, "", "12 + 3", "жщъ фцч хжщ"]), models).collect()}
    assert all(found[k].lang_pred == ("aa", "bb")[k % 2] and found[k].accepted for k in range(80))
    assert all(found[k].lang_pred == "und" and not found[k].accepted for k in (80, 81, 82))
    assert not found[83].accepted
    assert language_id.train(documents(spark, [])) is None


def test_token_ids_equal_the_library(spark, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + ["ab" * 3000, "It's 12 o'clock  \n\n now<|endoftext|>", " " * 300 + "x"]
    encoded = byte_bpe.encode(documents(spark, texts), ranks)
    for row in encoded.collect():
        assert row.ids == known.encode_ordinary(texts[row.doc_id] or "")
    for row in byte_bpe.decode(encoded, ranks).collect():
        assert bytes(row.data) == (texts[row.doc_id] or "").encode()


def test_main_text(spark):
    def page(k):
        return (f"<html><body><div class=top><p>Welcome to our site</p></div><nav><a>Home</a></nav><article><h1>Title {k}</h1>"
                f"<p><b>{prose(k, 30)}<br>a&amp;b<p>Second &nbsp; {k}</article><div id=comments>Nice!</div></body></html>")

    rows = [(k, "http://Site.example/a", page(k)) for k in range(12)] + [(12, None, None), (13, "x", "<p>a < b <i title='>'>c"), (14, "", "")]
    found = dict(site_style.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    for k in range(12):
        assert found[k] == f"Title {k}\n\n{prose(k, 30)} a&b\n\nSecond {k}"
    assert (found[12], found[13], found[14]) == ("", "a < b c", "")


def test_main_text_of_a_large_host_with_near_copies(spark):
    def page(k):
        # The first 300 pages are copies that differ in their longest paragraph.
        own = [prose(j if k < 300 else 100 * k + j, 20) for j in range(9)] + [prose(k, 24)]
        return f"Part {k % 20 if k >= 300 else 0}", own

    def html(k):
        title, own = page(k)
        return f"<div class=top><p>Welcome to our site</p></div><h1>{title}</h1>" + "".join(f"<p>{x}</p>" for x in own)

    rows = [(k, "http://site.example/a", html(k)) for k in range(400)]
    found = dict(site_style.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert all(found[k] == "\n\n".join([page(k)[0], *page(k)[1]]) for k in range(400))


@pytest.mark.parametrize("wrapper", [
    "div class='layout has-sidebar'", "div class='content with-sidebar'", "div class='widget'", "form id=search"])
def test_wrappers_keep_the_article(wrapper):
    tag = wrapper.split()[0]
    html = (f"<{wrapper}><p>Lead</p><div class='sidebar'><p>Links</p></div><article><h1>Title</h1><p>Text <span class=ads>Buy</span>"
            f"goes on</p><div class=share>Share</div></article><div class='related'><article>Other</article></div></{tag}>"
            "<div class=site-footer>Contact</div>")
    assert site_style.read_page(html)[0] == ["Lead", "Title", "Text goes on"]
    assert site_style.read_page("<div class='layout has-sidebar'><p>Text</p></div>")[0] == ["Text"]


def test_secrets(spark):
    draw = random.Random(4)
    sign = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strings = ["".join(draw.choices(sign, k=40)) for _ in range(200)]
    samples = spark.createDataFrame([(x, True) for x in strings[:150]] + [(x, False) for x in prose(9, 900).split()],
                                    "value string, random boolean")
    texts = ["é password = hunter22, token: abc", "AKIA" + "A1" * 8, "0" * 24 + " " + "ab" * 11, None, ""] + \
        [f"see {x} there" for x in strings[150:]] + [f"see {''.join(prose(k, 12).split())}7 there" for k in range(50)]
    # Made-up keys of letters alone, words in one run, and ruled lines.
    texts += [f"see {''.join(draw.choices(sign[:52], k=40))} there" for _ in range(50)] + \
        [f"see {''.join(prose(k, 12).split())} there" for k in range(50)] + ["-" * 60, "=" * 60, "_" * 60]
    found = secret_scan.find_secrets(documents(spark, texts), samples).collect()
    fixed = {(x.doc_id, x.kind, x.start, x.stop) for x in found if x.kind != "random"}
    assert fixed == {(0, "assign", 2, 21), (1, "access", 0, 20), (2, "hex", 0, 24)}
    judged = {x.doc_id for x in found if x.kind == "random"}
    assert len(judged & set(range(5, 55))) >= 48 and len(judged & set(range(55, 105))) <= 2
    assert len(judged & set(range(105, 155))) >= 40 and len(judged & set(range(155, 208))) <= 2


def test_random_runs_are_told_from_paths_and_numbers(spark):
    # All keys, paths and numbers are made up. The models see only what texts label by themselves.
    draw = random.Random(8)
    sign = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda: "".join(draw.choices(sign, k=40))
    number = lambda: "-".join(str(draw.randint(1000, 9999)) for _ in range(6))
    path = lambda k: f"{draw.randint(2001, 2029)}/{draw.randint(10, 12)}/{'-'.join(prose(k, 5).split())}"
    training = [f"{prose(k, 60)} {draw.randint(10, 9999)} {draw.randint(1000, 9999)} {prose(k + 1, 20)}\ntoken = {key()}" for k in range(150)]
    samples = secret_scan.labelled_samples(documents(spark, training))
    texts = [f"see {x} there" for x in [key() for _ in range(100)] + [path(k) for k in range(100)] + [number() for _ in range(100)]]
    found = {x.doc_id for x in secret_scan.find_secrets(documents(spark, texts), samples).collect()}
    assert len(found & set(range(100))) >= 95
    assert len(found & set(range(100, 200))) <= 2 and len(found & set(range(200, 300))) <= 2


@pytest.mark.parametrize("part, kept", [
    ("<section id='promotion'><p>Own</p></section>", True), ("<h2 id='search'>Own</h2>", True), ("<h2 id='comments'>Own</h2>", True),
    ("<div id='comments'><p>Own</p></div>", False), ("<article class='comment'><p>Own</p></article>", False),
    ("<div class='share-buttons'>Own</div>", False)])
def test_anchors_stay_and_comments_go(part, kept):
    found = site_style.read_page(f"<body><article><h1>Title</h1>{part}<p>End</p></article></body>")[0]
    assert found == (["Title", "Own", "End"] if kept else ["Title", "End"])


def test_site_branches_go_without_telling_names(spark):
    def html(k):
        return (f"<div class=a><ul><li>Start</li><li>News</li></ul></div><div class=b><h1>Title {k}</h1><p>{prose(k, 30)}</p>"
                f"<p>Updated</p></div><div class=c><p>All rights with us</p><p>{'AB'[k % 2]} edition</p></div>")

    for count in (12, 200):
        rows = [(k, "http://site.example/a", html(k)) for k in range(count)]
        found = dict(site_style.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
        assert all("Title" in x and "Start" not in x and "rights" not in x for x in found.values())


def test_archive_files_end_after_some_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 5000)
    rows = [(k, "u", prose(k, 3000 if k == 5 else 100)) for k in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"))
    sizes = [x.stat().st_size for x in (tmp_path / "w").glob("part-*")]
    assert len(sizes) > 3 and sorted(sizes)[-2] < 7000
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert {(x.record_id, bytes(x.payload).decode()) for x in found} == {(f"urn:page:{k}", html) for k, _, html in rows}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    big = "<p>" + "same " * 400
    rows = [(1, "http://a.example/x y", big), (2, None, big), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (6, "u", big + "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"))
    found = {x.record_id[-1]: x for x in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert [found[k].record_type for k in "123456"] == ["revisit"] + ["response"] * 5
    assert found["1"].refers_to == "urn:page:2" and found["1"].payload_bytes == len(big)
    assert all(found[str(k)].payload_digest == hashlib.sha1((html or "").encode()).hexdigest() for k, _, html in rows)

    # A deliberately damaged archive: one member broken, one cut off behind its record.
    members = [warc.gzip_member(warc.warc_record(k, "u", os.urandom(900), None)) for k in range(5)]
    broken = bytearray(b"".join(members)[:-9])
    at = len(members[0]) + 300
    broken[at:at + 4] = b"\0\1\2\3"
    got = list(warc.salvage(bytes(broken)))
    assert [x["record_id"][-1] for x in got if "record_id" in x] == ["0", "2", "3", "4"]
    gaps = [(x["start"], x["stop"]) for x in got if "gap" in x]
    assert gaps == [(len(members[0]), len(members[0] + members[1])), (sum(map(len, members[:4])), len(broken))]
    plain = [warc.warc_record(k, "u", b"text", None) for k in range(3)]
    got = list(warc.salvage(plain[0] + plain[1].replace(b"text", b"tex") + plain[2]))
    assert [x.get("record_id", "gap")[-1] for x in got] == ["0", "p", "2"]


def test_salvage_inside_a_member_of_many_records():
    # Deliberately damaged: one record of a member, then a member broken near its end.
    records = [warc.warc_record(k, "u", os.urandom(900), None) for k in range(6)]
    numbers = lambda data: [x["record_id"][-1] for x in warc.salvage(data) if "record_id" in x]
    damaged = records[2][:-40] + b"?" + records[2][-39:]
    whole = warc.gzip_member(b"".join([*records[:2], damaged, *records[3:]]))
    assert numbers(whole) == ["0", "1", "3", "4", "5"]
    assert [(x["start"], x["stop"]) for x in warc.salvage(whole) if "gap" in x] == [(0, len(whole))]
    cut = warc.gzip_member(b"".join(records))[:-1200]
    assert numbers(cut)[:4] == ["0", "1", "2", "3"] and numbers(cut + warc.gzip_member(records[5]))[-1] == "5"
