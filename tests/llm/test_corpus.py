"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from screenwise.llm import (boilerplate, decontaminate, language, licences, mixing, neardup, quality, token_files,
                            toxicity, urls)

GAP = re.compile("[\x20\x09-\x0d]+")
SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "sol", "vi", "dor", "pe", "nu"]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# Odd texts made up for the tests: missing, empty, blank, repeated and very long.
ODD = [None, "", " \n\t ", "a", "one two one two one two one two one two three", "x\nx\n\nx \nx", "é É|é É|" * 4,
       "word " * 30_000]


def test_measures_equal_a_plain_count(spark):
    texts = ODD + [" ".join(prose(i, 40) + prose(i, 12)) for i in range(6)]
    got = {r.doc_id: r.measures for r in quality.with_measures(
        table(spark, list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = [w for w in GAP.split(text or "") if w]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
        hit = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if GAP.sub("", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines))), i


def test_binomial_tail_is_exact(spark):
    for k, n in [(0, 1), (0, 300), (3, 50), (12, 400), (400, 20_000)]:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                             + i * math.log(0.02) + (n - i) * math.log(0.98)) for i in range(k + 1))
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), 0.02)).first()[0]
        assert got == pytest.approx(exact, rel=1e-8)


def test_cutoffs_need_enough_good_documents(spark):
    clean, noisy = " ".join(prose(1, 30)), " ".join(w + "###" for w in prose(2, 30))
    docs = table(spark, [(i, "en" if i < 900 else None, noisy if i % 9 == 0 else clean) for i in range(950)],
                 "doc_id long, lang string, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 9 != 0).cast("int").alias("quality"))
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert left == {i for i in range(950) if i % 9 or i >= 900}      # 45 labels certify nothing
    assert quality.keep_good(docs, labels.limit(0)).count() == 950


def test_benchmark_windows_are_found_on_both_paths(spark):
    item, short = prose(3, 20), prose(4, 5)
    texts = [" ".join(prose(5, 30) + [w.upper() + "," for w in item] + prose(6, 10)), " ".join(prose(7, 60)),
             "-".join(short), " ".join(item[:12]), *ODD]
    docs = table(spark, list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])], "doc_id long, text string")
    bench = table(spark, [(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string")
    found = [sorted(map(str, decontaminate.find_hits(docs, bench, max_broadcast=m).collect())) for m in (10_000, 0)]
    assert found[0] == found[1] and len(found[0]) == 3
    kept = decontaminate.drop_contaminated(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [1, *range(3, len(texts))]
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(docs.filter("doc_id < 3"), bench).collect()}
    assert cut[0].split() == prose(5, 30) + prose(6, 10) and cut[1] == texts[1] and cut[2] == ""
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_near_duplicates_equal_brute_force(spark):
    base = prose(8, 200)
    texts = [" ".join(base)] * 3 + [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 180, 20)]
    texts += [" ".join(prose(50 + i, 120)) for i in range(12)] + [" ".join(base[:100] + prose(9, 90)), *ODD]
    words = [[w for w in GAP.split((t or "").lower()) if w] for t in texts]
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = neardup.near_duplicates(table(spark, list(enumerate(texts)), "doc_id long, text string"), shingle=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if texts[r.doc_id] != ODD[6]} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts)) if texts[i] != ODD[6]}


def test_links_within_a_large_family_of_unlinked_texts(spark):
    # Every text is rather like all others, but enough so to be linked with one partner only.
    base, texts = prose(70, 150), []
    for i in range(300):
        rng = random.Random(i)
        own = list(base)
        for at in rng.sample(range(0, 150, 3), 7):
            own[at] = f"own{i}x{at}"
        partner = list(own)
        for at in rng.sample(range(1, 150, 3), 8):
            partner[at] = f"partner{i}x{at}"
        texts += [" ".join(own), " ".join(partner)]
    sets = [set(zip(w, w[1:])) for w in map(str.split, texts)]
    alike = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j])
    assert all(alike(i, i + 1) >= 0.8 for i in range(0, 600, 2))
    assert max(alike(i, j) for i in range(600) for j in range(i) if i // 2 != j // 2) < 0.8
    got = neardup.near_duplicates(table(spark, list(enumerate(texts)), "doc_id long, text string"), shingle=2).collect()
    missed = [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2]
    assert not missed


def test_shared_lines_stay_in_one_document(spark):
    own = [" ".join(prose(100 + i, 8)) for i in range(24)]
    docs = table(spark, [(i, f"site{i % 12}", f"{own[i]}\nAccept all our cookies\nshort") for i in range(24)]
                 + [(50, None, None), (51, "site1", "")], "doc_id long, source string, text string")
    got = {r.doc_id: r for r in boilerplate.cut_shared_lines(docs).collect()}
    assert got[0].n_cut == 0 and "cookies" in got[0].text
    assert all(got[i].text == f"{own[i]}\nshort" and got[i].n_cut == 1 for i in range(1, 24))
    assert got[50].text is None and got[51].text == ""
    assert boilerplate.cut_shared_lines(docs, min_sites=13).filter("n_cut > 0").isEmpty()


def test_lines_of_a_few_sites_are_cut(spark):
    long = " ".join(prose(200, 50))
    rows = [(0, "a", f"{long}\nSeen on two sites\nSeen on three sites"), (1, "b", f"{long}\nSeen on two sites"),
            (2, "c", "Seen on three sites"), (3, "d", "Seen on three sites\nSeen on one site"), (4, "d", "Seen on one site")]
    got = {r.doc_id: r.text for r in boilerplate.cut_shared_lines(table(spark, rows, "doc_id long, source string, text string")).collect()}
    assert got == {0: rows[0][2], 1: "Seen on two sites", 2: "", 3: "Seen on one site", 4: "Seen on one site"}


@pytest.mark.parametrize("min_sites", [3, 30])
def test_cut_lines_equal_a_plain_count(spark, min_sites):
    """Lines of all lengths on 1 to some 45 sites, many of them close to the threshold."""
    rng = np.random.default_rng(min_sites)
    pool = [" ".join(prose(300 + k, [2, 3, 8, 49, 50, 60][k % 6])) for k in range(60)]
    rows = []
    for i in range(400):
        lines = [line for k, line in enumerate(pool) if rng.random() < k / 300]
        site = int(rng.integers(50))
        rows.append((i, f"site{site}" if site else None, "\n".join(lines + lines[:1] + ["", f"own words of {i}"])))
    sites, home = {}, {}
    for i, site, text in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(site)
            home.setdefault(line, i)
    words = {line: len(line.split()) for line in sites}
    cut = {line for line in sites if words[line] >= 3 and len(sites[line]) >= (2 if words[line] >= 50 else min_sites)}
    assert any(min_sites <= len(sites[line]) < min_sites + 4 for line in cut)
    got = {r.doc_id: r for r in boilerplate.cut_shared_lines(
        table(spark, rows, "doc_id long, source string, text string"), min_sites=min_sites).collect()}
    for i, _, text in rows:
        kept = [line for line in text.split("\n") if line not in cut or home[line] == i]
        assert (got[i].text, got[i].n_cut) == ("\n".join(kept), text.count("\n") + 1 - len(kept))


def test_quotas_and_overlapping_sources(spark):
    assert mixing.quotas({"a": 10, "b": 1000, None: 10}) == pytest.approx({"a": 30, "b": 1020 - 60, None: 30})
    taken = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}       # nothing is repeated when it need not be
    docs = table(spark, [(i, f"s{i % 3}" if i % 7 else None, " ".join(prose(i, 5 + i % 40))) for i in range(600)]
                 + [(700, "s0", None)], "doc_id long, source string, text string")
    rows = mixing.source_mix(docs).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 45
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.source_mix(docs.repartition(7)).collect()))


def test_quality_stage_keeps_clashing_columns(spark):
    """Columns named like the rules' own measures and verdicts come back as they were."""
    text = " ".join(f"word{i}" for i in range(30))
    docs = table(spark, [(1, "en", text, "m", 7, None), (2, "en", "short", "m", 8, None), (None, None, text, "n", 9, None)],
                 "doc_id long, lang string, text string, measures string, kept long, base_failed string")
    labels = table(spark, [(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted((r["measures"], r["kept"]) for r in kept.collect()) == [("m", 7), ("n", 9)]
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_flow_equals_minimum_cuts(seed):
    """However often documents may repeat, the flow routes as many words as the smallest cut lets through."""
    rng = random.Random(seed)
    patterns = {tuple(sorted(rng.sample("abcd", rng.randint(1, 3)))): rng.randint(0, 30) for _ in range(rng.randint(1, 6))}
    quota = {s: rng.randint(0, 80) for s in "abcd"}
    cuts = [c for n in range(5) for c in itertools.combinations("abcd", n)]
    taken = mixing.route(patterns, quota)
    for copies in (1, 2, 3):
        smallest = min(sum(quota[s] for s in cut) + sum(copies * n for p, n in patterns.items() if not set(p) <= set(cut))
                       for cut in cuts)
        assert sum(min(taken[p], copies * n) for p, n in patterns.items()) == smallest


def test_mix_fills_up_behind_a_document_too_long(spark, monkeypatch):
    """What one long document leaves open goes to later buckets; equal sets of overlapping sources share a plan."""
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 5)
    rows = [(i, ["a"] if i % 3 else ["a", "b"], 5_000 if i % 40 == 0 else 1 + i % 17) for i in range(400)]
    rows += [(1_000 + i, ["b"], 10) for i in range(50)] + [(2_000, ["b"], 0), (None, ["b"], 7), (None, ["b"], 7)]
    mixed, quota = mixing.mix(table(spark, rows, "id long, members array<string>, size long"))
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
    assert all(r["copies"] == 0 for r in got if not r["size"])
    patterns = {}
    for _, members, size in rows:
        patterns[tuple(members)] = patterns.get(tuple(members), 0) + size
    wanted = mixing.route(patterns, {s: target for s, (_, target) in quota.items()})
    for pattern, words in wanted.items():
        left = [r for r in got if tuple(r["members"]) == pattern and r["size"] and r["copies"] == words // patterns[pattern]]
        missing = words - sum(r["copies"] * r["size"] for r in got if tuple(r["members"]) == pattern)
        assert 0 <= missing and all(r["size"] > missing for r in left if r["id"] is not None)


def test_mix_returns_each_row_once(spark):
    # Missing and repeated keys, made up for the test.
    rows = [(None, "a", "one two three", 1), (None, "a", "four five six", 2), (7, "a", "one two", 3), (7, "a", "one two", 3),
            (7, "a", "one two", 3), (8, "a", "seven", 4), (9, "a", "", 5)]
    docs = table(spark, rows, "doc_id long, source string, text string, extra long")
    got = corpus_pipeline.source_mixing(spark, docs, "")
    assert got.columns == [*docs.columns, "size", "source_size", "target", "taken", "copies"]
    assert sorted(map(str, got.select(*docs.columns).collect())) == sorted(map(str, docs.filter("doc_id is null or doc_id < 9").collect()))


def test_languages_of_held_out_texts(spark):
    other = lambda seed: " ".join(w.translate(str.maketrans("aeiou", "ouaei")) + "sch" for w in prose(seed, 30))
    rows = [(i, "xx" if i % 2 else "yy", " ".join(prose(i, 30)) if i % 2 else other(i)) for i in range(200)]
    docs = table(spark, rows + [(900, None, None), (901, "xx", "12 %"), (902, "xx", "½ ² 3")], "doc_id long, lang string, text string")
    names, logs = language.fit_languages(docs.filter("doc_id < 100"))
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, names, logs).collect()}
    assert all(got[i] == lang for i, lang, _ in rows) and got[900] == got[901] == got[902] == "und"


def test_language_scores_equal_a_plain_sum(spark, monkeypatch):
    """Blocks may cut a text anywhere, and a language with a single document stays known."""
    rows = [(i, "en" if i % 2 else "de", " ".join(prose(i % 2, 30))) for i in range(60)] + [(99, "xx", "\u0416\u0443\u043a " * 9)]
    docs = table(spark, rows, "doc_id long, lang string, text string")
    names, logs = language.fit_languages(docs, sample=20)
    assert names == ["de", "en", "xx"]
    texts = ["", "a", *[r[2] for r in rows[-3:]], "\u0416", "long " * 500]

    def plain(text):
        codes, _ = language._codes([text])
        return sum(logs[language._gram_ids(codes, n)].astype(float).sum(axis=0) for n in language.GRAMS)

    for cells in (3, 50, 1 << 20):
        monkeypatch.setattr(language, "CELLS", cells)
        for text, got in zip(texts, language._log_odds(texts, logs)):
            # Each text is followed by three blanks; a text on its own ends in three more, which start no n-gram.
            assert got == pytest.approx(plain(text), rel=1e-4)


def test_toxicity_gradients_and_held_out_texts():
    # Made-up insults stand in for toxic words.
    texts = [" ".join(prose(i, 60)[:30] + (["grumblefool"] if i % 3 == 0 else []) + prose(i, 60)[30:]) for i in range(400)]
    model = toxicity.train(texts[:300], np.arange(300) % 3 == 0)
    scores = toxicity.score_texts(texts[300:] + ["", " ".join(prose(1, 5000)) + " grumblefool"], model)
    assert ((scores[:100] >= 0.5) == (np.arange(300, 400) % 3 == 0)).mean() > 0.95
    assert scores[100] == 0 and scores[101] >= 0.5
    assert toxicity.train(texts[:5], np.zeros(5, bool)) is None
    net = {k: v.astype(np.float64) for k, v in model[1].items()}
    x, real = np.random.default_rng(0).normal(size=(6, 2, 3)), np.ones((6, 2), bool)
    grads = toxicity._gradients(net, np.ones(2), toxicity._forward(net, x, real)[1])
    for name in net:
        at = (0,) * net[name].ndim
        more, less = ({**net, name: net[name].copy()} for _ in range(2))
        more[name][at] += 1e-3
        less[name][at] -= 1e-3
        slope = (toxicity._forward(more, x, real)[0] - toxicity._forward(less, x, real)[0]).sum() / 2e-3
        assert grads[name][at] == pytest.approx(slope, rel=1e-2, abs=1e-4), name


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_token_counts_round_trip(spark, tmp_path, block):
    lengths = [[3, 0, 0, 12, 1], [5], []]
    for i, own in enumerate(lengths):
        data = [t for n in own for t in [*range(1, n + 1), 99]] + ([7, 7] if i == 0 else [])
        (tmp_path / f"{i}.bin").write_bytes(np.array(data, "<u2").tobytes())
    got = token_files.document_lengths(token_files.token_files(spark, str(tmp_path)), 99, block_tokens=block).collect()
    for i, own in enumerate(lengths):
        rows = sorted((r.document, r.n_tokens, r.ended) for r in got if r.path.endswith(f"{i}.bin"))
        assert rows == [(k, n, True) for k, n in enumerate(own)] + ([(5, 2, False)] if i == 0 else [])


def test_licence_statements(spark):
    mit = licences.TEMPLATES[4][1]
    docs = table(spark, [(1, "Some prose here.\nReleased under the MIT license"), (2, mit.replace(" ", "\n")), (3, None),
                         (4, "Released under the weather again"), (5, "")], "doc_id long, text string")
    got = {(r.doc_id, r.line, r.licence) for r in licences.find_licences(docs).collect()}
    assert got == {(1, 1, "MIT"), (2, -1, "MIT")}


def test_url_rules_and_model(spark):
    labelled = table(spark, [(f"http://{h}.example.org/a", int("spam" in h)) for h in
                             ("spam-one", "two-spam", "spam-shop", "library", "museum", "history")], "url string, blocked int")
    pages = table(spark, [(1, "https://WWW.Example.com/en/x?q"), (2, "http://a.example.com/en/"), (3, "http://b.com/q#t"),
                          (4, "http://b.com"), (5, None), (6, "no scheme"), (7, "http://big-spam.example.org/b")],
                  "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages, urls.train_url_model(labelled)).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert (got[2].rule, got[3].rule, got[4].rule) == ("example.com/en/", "com/", None)
    assert (got[5].host, got[6].path, got[7].verdict) == ("", "", "block")
