"""Each training-data operator against a brute-force version on small rows, odd rows included. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltline.llm import contamination, language_model, lines, near_duplicates, packing, pages, passages, toxicity, urls, vectors
from voltline.llm.hashing import sequence_hashes
from voltline.plans.common import new_run

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    """A documents table with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, n long")


ODD = [(1, None), (2, ""), (3, " \n\t\n"), (4, "One"), (4, "One"), (5, "a" * 5000), (6, "ÄÖ ü\nß  é x")]


def test_top_k_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 40)]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 40), (302, [None] * 40), (None, [1.0] * 40), (303, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", vectors.quantize("v").alias("vector"))
    found = vectors.top_k(table, table.filter("id % 50 = 0"), 5).collect()
    whole = {i: np.floor(1024 * np.array(v)) for i, v in rows[:300]}
    for q in range(0, 300, 50):
        expected = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r.score, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == expected
    assert vectors.top_k(table.limit(0), table.limit(0)).count() == 0


def test_line_index_and_repeated_lines(spark):
    rows = ODD + [(10, "A shared line here\nown words of ten\nshort"), (11, "short\n  a SHARED line here\t\nmore"), (12, "A shared line here")]
    kept = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert kept[10].text == rows[-3][1] and kept[11].text == "short\nmore" and kept[12].text == ""
    assert (kept[11].n_lines, kept[11].n_dropped, kept[1].n_lines, kept[1].text) == (3, 1, 1, "")
    assert len(kept) == 9 and lines.drop_repeated_lines(documents(spark, [])).count() == 0
    clashing = documents(spark, rows).withColumn("_block", F.lit(7).cast("long")).withColumn("line", F.lit("x"))
    found = lines.drop_repeated_lines(clashing).filter("doc_id = 11").first()
    assert (found.text, found["_block"], found.line) == ("short\nmore", 7, "x")
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 62, 5000).astype(np.uint64))
    assert sorted(lines.PerfectHash(keys).places(keys)) == list(range(len(keys)))


def test_passages_match_brute_force(spark):
    shared = prose(1, 60)
    rows = ODD + [(20, prose(2, 80) + shared + prose(3, 50)), (21, shared[5:] + prose(4, 90)), (22, "ab" * 300), (23, prose(5, 200))]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + 200] for _, t in data for k in range(len(t) - 199))
    expected = Counter()
    for i, t in data:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[i, len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = passages.remove_repeated_passages(documents(spark, rows), new_run(spark, "test")).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == expected


def test_near_duplicate_groups_match_brute_force(spark):
    rows = list(ODD)
    for family in range(6):
        base = prose(family, 120).split()
        for copy in range(120 if family == 0 else 8):  # in the large family, some copies resemble only a few others
            words = list(base)
            for place in random.Random(family * 1000 + copy).sample(range(120), copy % (7 if family == 0 else 4)):
                words[place] = f"changed{copy}"
            rows.append((1000 + 1000 * family + copy, " ".join(words)))
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").encode().lower().split()) else set()
            for i, t in rows}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in range(10):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_near_duplicates(documents(spark, rows), new_run(spark, "test")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_toxicity_is_learned_and_carries_over_to_longer_texts(spark):
    rows = [(i, prose(i, 60) + (" you dolt " if i % 5 == 0 else " ") + prose(i + 900, 20)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents(spark, rows), labels)
    later = rows[300:] + [(1000, prose(7, 5000) + " dolt")] + ODD
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(documents(spark, later), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400)) and scores[1000] >= 0.3
    assert all(0 <= scores[i] < 0.3 for i, _ in ODD)


def test_toxicity_merges_only_near_copies():
    own = lambda i: np.arange(1000 * i, 1000 * i + 50)  # made-up hashes of terms; all documents share the smallest three
    rows = [np.concatenate([[1, 2, 3], [99] * (i % 5 == 0), own(i + 1)]).astype(np.uint64) for i in range(100)]
    toxic = np.array([int(i % 5 == 0) for i in range(100)])
    assert toxicity.fit(rows, toxic).terms.tolist() == [99]
    assert toxicity.fit(rows[:1] * 50 + rows[1:2] * 50, toxic * 0 + np.repeat([1, 0], 50)).terms.tolist() == []


def test_url_rules_and_terms(spark):
    cases = {None: ("", "", None, "allow"), "example": ("", "", None, "allow"), "http://A.com/x": ("a.com", "/x", "com/", "allow"),
             "http://m.example.com/en/1?q": ("m.example.com", "/en/1", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://casino.notexample.org/casino#x": ("casino.notexample.org", "/casino", None, "block"),
             "http://a.org/free-poker": ("a.org", "/free-poker", None, "block"), "http://a.org/freedom-poker": ("a.org", "/freedom-poker", None, "allow"),
             "http://a.com?x/": ("a.com", "", None, "allow")}
    found = urls.judge_urls(spark.createDataFrame([(u, "old") for u in cases], "url string, host string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


def test_url_terms_in_all_forms(spark):
    bad = ["http://blog.adult-x.example.org/1", "http://free-bets.org/", "http://a.org/Adult_Videos", "http://casinos.org", "http://a.org/winners/discounts"]
    good = ["http://a.org/adult-education", "http://a.org/bet/bets", "http://essex.org/free", "http://a.org/time-slots", "http://a.org/adult/x-ray"]
    # Names of games and medicines, and everyday words, on harmless sites.
    good += ["https://en.wikipedia.org/wiki/Casino_Royale", "https://medlineplus.gov/druginfo/xanax", "http://health.gov/sex/free-clinic",
             "http://school.edu/free-discounts", "http://jobs.org/adult-education/free", "en.wikipedia.org/wiki/Casino_Royale"]
    bad += ["http://a.org/casino/roulette", "http://xanax.org?a", "http://a.org/cheap%20pills"]
    found = urls.judge_urls(spark.createDataFrame([(u,) for u in bad + good], "url string")).collect()
    assert {r.url for r in found if r.verdict == "block"} == set(bad)


def test_page_text_with_and_without_article():
    page = ("<body><div>Site</div><div><h2>T{0}</h2><p>Some <b>bo</b>ld words {0} &amp; more<p>Second  part {0}, at length."
            "<div class='comments'>Nice {0}</div></div><div>Imprint</div></body>")
    assert pages.extract([page.format(i) for i in range(6)])[3] == "T3 Some bold words 3 & more Second part 3, at length."
    assert pages.extract(["<nav>a</nav><article><h1>A</h1>b<script>c</p></script><p>d</article>e", None, ""]) == ["A b d", "", ""]


def test_odd_pages_do_not_stop_the_job_or_decide_for_others():
    deep = "<div>" * 3000 + "deep<p>text</p><nav>menu<div>more</div></nav>end" + "</div>" * 3000
    assert pages.extract([deep]) == ["deep text end"]
    assert pages.extract(["<article>a<![foo[bar]]>b<![CDATA[c]]></article>"])[0].startswith("ab")
    page = "<body><div>Site</div><div><h2>T{0}</h2><p>Words of page {0}, at length.</div><div>Imprint</div></body>"
    found = pages.extract([None, "<p>alone", *(page.format(i) for i in range(6))])
    assert found == ["", "alone", *(f"T{i} Words of page {i}, at length." for i in range(6))]


def test_article_inside_wrapper_named_after_a_sidebar():
    article = "<article><h1>A</h1><p>b</p></article>"
    for wrapper in ("content with-sidebar", "no-sidebar", "content-sidebar-wrap"):
        page = f"<div class='{wrapper}'>{article}<div class='sidebar'>c</div></div><div class='comments'><article class='comment'>d</article></div>"
        assert pages.extract([page]) == ["A b"] and pages.extract([f"<main>{page}</main>"]) == ["A b"]
    assert pages.extract([f"{article}<div class='related'><article>e</article></div>"]) == ["A b"]


def test_packing_keeps_every_id_once(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    rows = ODD + [(i, prose(i, 30 * (i % 9))) for i in range(50, 90)] + [(99, "a <|endoftext|>  b \n c ")]
    pieces = packing.pack(documents(spark, rows), folder, new_run(spark, "test"), 64).orderBy("doc_id", "start").collect()
    whole = packing.tokenizer(folder).whole
    held = {}
    for p in pieces:
        held.setdefault(p.doc_id, b"")
        held[p.doc_id] += bytes(p.tokens)
    for i, text in rows:
        if i != 4:  # the repeated row
            assert np.frombuffer(held[i], "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0]
    sizes = Counter()
    for p in pieces:
        sizes[p.sequence_id] += p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())


def test_related_documents_are_packed_together_from_anywhere_in_the_table(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    topics = "volcano orchestra penguin algebra submarine cinnamon glacier parliament".split()
    rows = [(100 * half + i, f"{topic} " * 8 + "and the of to in " * 4) for half in range(2) for i, topic in enumerate(topics)]
    table = documents(spark, rows).repartitionByRange(8, "doc_id")
    pieces = packing.pack(table, folder, new_run(spark, "test"), 64, 60).collect()  # an index holds two or three documents
    held = {}
    for p in pieces:
        held.setdefault(p.doc_id, set()).add(p.sequence_id)
    assert sum(bool(held[i] & held[100 + i]) for i in range(8)) >= 6


def test_hashes_of_long_runs_depend_on_their_words_alone():
    words = np.random.default_rng(3).integers(0, 1 << 62, 90).astype(np.uint64)
    twice = np.concatenate([words, words])
    for length in (1, 2, 5, 7, 32, 63, 90):
        hashes = sequence_hashes(twice, length)
        assert len(hashes) == 181 - length and len(np.unique(hashes)) == min(90, 181 - length)
        assert (hashes[: 91 - length] == sequence_hashes(words, length)).all() and hashes[0] == hashes[90]
    assert len(sequence_hashes(words, 91)) == 0


def test_rearranged_benchmark_items_are_found(spark):
    item = prose(1, 40).split()
    bench = spark.createDataFrame([(1, " ".join(item)), (2, prose(2, 30)), (3, None), (4, "w1")], "item_id long, text string")
    rows = ODD + [(30, " ".join([prose(3, 50), *item[20:], prose(4, 9), *item[:20]]).upper()), (31, prose(5, 300)), (32, " ".join(item[:15]))]
    found = contamination.find_contaminated(documents(spark, rows), bench).collect()
    assert [(r.doc_id, r.item_id, r.covered) for r in found] == [(30, 1, 40)]


def test_language_model_sums_to_one_and_counts_exactly(spark):
    rows = ODD + [(i, "a b c a b " + prose(i, 20)) for i in range(100, 160)]
    scored = language_model.score_texts(documents(spark, rows), F.col("doc_id") % 3 != 0, new_run(spark, "test"))
    found = {r.doc_id: r for r in scored.collect()}
    counts = Counter(w for i, t in rows if i % 3 for w in [*(t or "").encode().lower().split(), None])
    total = sum(counts.values()) + len(counts) + 1
    for i, text in rows:
        words = [*(text or "").encode().lower().split(), None]
        base = sum(np.log10((counts[w] + 1) / total) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].n_known == sum(counts[w] > 0 for w in words)
    assert all(found[i].score > found[i].base_score for i in range(100, 160))


def test_language_model_uses_every_sequence_however_rare(spark):
    rows = ODD + [(i, prose(i % 7, 5) + " " + prose(i, 30)) for i in range(100, 130)]
    scored = language_model.score_texts(documents(spark, rows), F.col("doc_id") % 3 != 0, new_run(spark, "test")).collect()
    framed = lambda text: ["<s>", "<s>", *(text or "").encode().lower().split(), "</s>"]
    seen = Counter(tuple(words[k - n + 1 : k + 1]) for i, text in rows if i % 3 for words in [framed(text)]
                   for k in range(2, len(words)) for n in (1, 2, 3))
    size = sum(n for s, n in seen.items() if len(s) == 1) + sum(len(s) == 1 for s in seen) + 1

    followers, often = {}, Counter((len(s), n) for s, n in seen.items())
    for s, n in seen.items():
        followers.setdefault(s[:-1], []).append(n)

    def probability(*sequence):
        if len(sequence) == 1:
            return (seen[sequence] + 1) / size
        after, shorter = followers.get(sequence[:-1]), probability(*sequence[1:])
        once, twice = often[len(sequence), 1], often[len(sequence), 2]
        off = (once + 1) / (once + 2 * twice + 2)
        return (max(seen[sequence] - off, 0) + off * len(after) * shorter) / sum(after) if after else shorter

    expected = sorted((i, sum(np.log10(probability(*words[k - 2 : k + 1])) for k in range(2, len(words))))
                      for i, text in rows for words in [framed(text)])
    assert [i for i, _ in expected] == sorted(r.doc_id for r in scored)
    assert sorted((r.doc_id, r.score) for r in scored) == [(i, pytest.approx(score)) for i, score in expected]
    vocabulary = [s[0] for s in seen if len(s) == 1] + ["never seen"]
    for state in [s for s in followers if len(s) == 2][:50]:
        assert sum(probability(*state, word) for word in vocabulary) == pytest.approx(1)



def test_near_duplicates_of_an_empty_table_or_without_links(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, []), new_run(spark, "test")).count() == 0
    found = near_duplicates.group_near_duplicates(documents(spark, [(7, None), (8, prose(1, 50)), (9, prose(2, 50))]), new_run(spark, "test"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(7, 7), (8, 8), (9, 9)}


def test_filter_of_ids_loses_none_and_stops_nearly_all_others(spark):
    wanted = near_duplicates.id_filter(spark.range(-500, 500))
    ids = pa.record_batch({"id": pa.array([*range(-500, 10_000), None], pa.int64())})
    passed = near_duplicates.passing(ids, "id", wanted)["id"].to_pylist()
    assert passed[:1000] == list(range(-500, 500)) and len(passed) < 1020


def test_memory_of_training_is_given_back():
    def resident() -> int:
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    arrays = [np.ones(1000) for _ in range(30_000)]  # 240 MB in small parts
    last, full = arrays.pop(), resident()
    del arrays
    toxicity.return_memory()
    assert full - resident() > 150_000_000 and last.all()
