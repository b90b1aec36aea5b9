"""Training-data operators against plain versions of themselves, on small and odd tables made up for the test."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from brassworks.llm import components, context_tree, exact_dedup, mixing, near_dedup, near_vectors, packing, quality, surrogates, toxicity, url_filter
from brassworks.llm.bytegrams import codes
from brassworks.llm.context_tree import build_tree, log_probability, score_texts
from brassworks.llm.tokens import WordEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, source string, _size string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and repeated rows, and columns named like internal ones."""
    draw = random.Random(4)
    words = [f"w{draw.randrange(400)}" for _ in range(300)]
    near = words[:150] + ["changed"] + words[151:]
    texts = [" ".join(words), " ".join(words).upper(), " ".join(near), "", None, "one two", "One  two", " \n", "É é", "x" * 5000]
    texts += [" ".join(f"v{draw.randrange(900)}" for _ in range(40)) for _ in range(20)]
    rows = [(i, t, draw.choice(["a", "b", None]), "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[5], rows[10], (None, "no id", "a", "clash", "clash"), (None, "one two", "b", "clash", "clash")]
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


def test_exact_copies(docs):
    rows, marks = docs.collect(), exact_dedup.mark_copies(docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault(lowered(r.text), []).append(r.doc_id)
    expected = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((str(m.doc_id), str(m.keep_id), m.group_size) for m in marks) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(lowered(r.text) for r in kept.collect()) == sorted(groups)


def test_near_copies(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_groups(docs).collect() if r.doc_id is not None}
    assert found[0] == found[1] == (296, 0) and found[2] == (296, 0)
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[7] == (0, 7)
    assert found[5] == found[6] == (1, 5)
    assert all(found[i][1] == i for i in range(10, 30))


def test_corpus_drops_texts_that_share_four_fifths(spark):
    """Two changed words leave 90 of 110 different word runs in common, 82 %."""
    words = [f"w{i}" for i in range(104)]
    other = [*words[:30], "changed", *words[31:70], "changed", *words[71:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_similar_texts(spark, docs, "").collect()] == [1]
    assert near_dedup.drop_near_copies(docs).count() == 2
    rows = [np.unique([hash(tuple(t[i : i + 5])) for i in range(100)]).astype(np.int64).tobytes() for t in (words, other)]
    tile = pa.table({"id": [1, 2], "n": [100, 100], "shingles": rows, "outside": [False, True]})
    assert [near_dedup.similar_in_tile(tile, percent).num_rows for percent in (80, 85)] == [2, 0]


def test_targets_and_taken_words(docs):
    mix = mixing.allot(docs).select("_row.source", "_mix.*").collect()
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        taken = sum(p["words"] for r in own for p in r.pieces)
        assert taken == int(own[0].target) and own[0].source_size == sum(r.size for r in own)
        assert all(sum(p["words"] for p in r.pieces) <= 3 * r.size for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    whole = mixed.collect()
    assert {(r.doc_id, r.text) for r in whole} <= {(r.doc_id, r.text) for r in docs.collect()}
    for source in {r.source for r in mix}:
        target, most = next((r.target, max(x.size for x in mix if x.source == source)) for r in mix if r.source == source)
        assert abs(sum(len(r.text.split()) for r in whole if r.source == source) - target) <= most / 2 + 1


def test_every_document_stays_whole_at_the_borders_of_shards(spark):
    """The long text fills the runs of several shards and still lies in one; all of a lone source is taken."""
    texts = [" ".join(["long"] * 9000)] + [f"text {i} " + "word " * (i % 700) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for levels in (None, 6):
        mixed = mixing.mix_documents(docs, levels=levels)
        assert sorted(r.text for r in mixed.collect()) == sorted(texts)
    assert mixing.shard_levels(0) == mixing.shard_levels(5e6) == 4 and 2 ** mixing.shard_levels(1e13) * mixing.SHARD_WORDS >= 1e13


def test_packing_is_gapless_and_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, size=64).collect()
    expected = []
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        expected += [(str(r.doc_id), a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64].tobytes())) for a in range(0, len(ids), 64)]
    assert sorted((str(r.doc_id), r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_encoding_many_new_words_takes_little_memory():
    """The words are made up for the test."""
    texts = pa.array([" ".join(f"w{i:x}q{i * 7919:x}" for i in range(k, k + 1000)) for k in range(0, 100_000, 1000)])
    encoder = WordEncoder(tokenizer_json())
    tracemalloc.start()
    try:
        tokens = sum(len(ids) for _, _, ids, _ in encoder.encode(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tokens > 1_000_000
    assert peak < 40e6  # the texts have 1.5 MB


def test_draining_empties_a_bin_by_exchange():
    lengths = np.array([6, 3, 5, 4, 2])
    assert len(packing.drain([[0, 1], [2, 3], [4]], lengths, 10)) >= 2
    assert len(packing.drain([[0], [1], [2], [3]], np.array([5, 5, 5, 5]), 10)) == 2


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((40, 20))
    vectors = np.concatenate([base, base[:20] + 0.2 * draw.standard_normal((20, 20)), base[:3]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 20, 0), (102, [float("nan")] * 20, 0), (103, vectors[0].tolist(), None), (104, [None] * 20, 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (x @ x.T >= 0.93) & (np.arange(63)[:, None] % 2 == np.arange(63)[None, :] % 2) & ~np.eye(63, dtype=bool)
    assert [got[i][0] for i in range(63)] == links.sum(axis=1).tolist()
    assert all(got[i] == (0, i) for i in range(100, 105))


def test_context_tree_is_a_distribution_and_learns(docs):
    levels = [(np.array([97, 98], np.uint64), np.array([9, 3])), (np.array([97 << 8 | 98, 98 << 8 | 97], np.uint64), np.array([3, 9]))]
    chance = 10 ** log_probability(build_tree(levels), np.arange(256, dtype=np.uint64) | np.uint64(97 << 8))
    assert abs(chance.sum() - 1) < 1e-5 and chance.argmax() == 98
    rows = score_texts(docs).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in rows)


def test_scores_use_every_context_of_a_large_corpus(spark, monkeypatch):
    """Random letters have so many contexts that no task could be sent all of them."""
    monkeypatch.setattr(context_tree, "FREQUENT_CODES", 100_000, raising=False)
    draw = np.random.default_rng(5)
    texts = [bytes(draw.integers(97, 123, 12_000, dtype=np.uint8)).decode() for _ in range(40)]
    texts += [texts[0][:3000] + texts[1][:3000]] * 3
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    grams = [codes(np.frombuffer(b"\n" * 5 + t.encode() + b" \n", np.uint8), 6)[5:] for t in texts]
    keys, counts = np.unique(np.concatenate([g for i, g in enumerate(grams) if not got[i].held_out]), return_counts=True)
    tree = build_tree(context_tree.code_levels(keys, counts, range(6)))
    assert any(r.held_out for r in got.values())
    trained = [t for i, t in enumerate(texts) if not got[i].held_out]
    new = (sum(trained.count(t) == 1 for t in trained) + 0.5) / (2 * len(trained) + 1)
    expected = [log_probability(tree, g).sum() + 2 * np.log10(1 - new) if t in trained
                else log_probability(tree, g[-1:]).sum() + np.log10(new) + np.log10(1 - new) for t, g in zip(texts, grams)]
    assert [got[i].score for i in range(len(texts))] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("sent", [3, 500_000])
def test_unknown_words_cost_the_same_whatever_their_length(spark, monkeypatch, sent):
    """Few words and codes may be sent to the tasks at first, so that the others are joined."""
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", sent)
    monkeypatch.setattr(context_tree, "FREQUENT_CODES", sent)
    draw = random.Random(8)
    known = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6))) for _ in range(150)]
    texts = [" ".join(draw.choices(known, k=30)) for _ in range(60)]
    texts = [f"{t} {'xyz' * (400 if i % 2 else 1)}{i} {known[i]}" for i, t in enumerate(texts)] + ["", None, "only" * 500]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    split = [(t or "").split() for t in texts]
    counts = Counter(word for i, ws in enumerate(split) if not got[i].held_out for word in ws)
    grams = [codes(np.frombuffer(b"\n" * 5 + "".join(f"{x} " for x in ws).encode() + b"\n", np.uint8), 6)[5:] for ws in split]
    keys, n = np.unique(np.concatenate([g for i, g in enumerate(grams) if not got[i].held_out]), return_counts=True)
    tree = build_tree(context_tree.code_levels(keys, n, range(6)))
    new = (sum(n == 1 for n in counts.values()) + 0.5) / (got[0].train_tokens + 1)
    for i, (ws, g) in enumerate(zip(split, grams)):
        scored = np.concatenate([np.full(len(x.encode()) + 1, x in counts) for x in ws] + [[True]])
        unknown = sum(x not in counts for x in ws)
        expected = log_probability(tree, g[scored]).sum() + unknown * np.log10(new) + (len(ws) + 1 - unknown) * np.log10(1 - new)
        assert got[i].score == pytest.approx(expected, rel=1e-5)
        assert got[i].n_known == len(ws) + 1 - unknown
    assert all(r.score > 1.2 * r.base_score for r in got.values() if r.held_out and r.n_tokens > 2)


def test_url_rules(spark):
    urls = ["http://a.com/x", "HTTP://WWW.Example.com/en/1?q", "http://b.example.com/en/", "http://notexample.com/en/", "x", None,
            "https://m.q.net/fr/2#a", "http://q.net/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("a.com", "com/"), 1: ("www.example.com", "www.example.com/en/"), 2: ("b.example.com", "example.com/en/"),
                   3: ("notexample.com", "com/"), 4: ("", None), 5: ("", None), 6: ("m.q.net", "net/fr/"), 7: ("q.net", None)}


def test_url_models_count_every_context(spark, monkeypatch):
    """Few codes may be sent to the tasks here, the others are joined; the result is that of models built in one piece."""
    monkeypatch.setattr(url_filter, "FREQUENT_CODES", 50)
    draw = random.Random(3)
    letters = {"com": "abcde", "net/fr": "vwxyz", "org": "abcde", "info": "vwxyz"}
    urls = []
    for i in range(400):
        end = draw.choice(list(letters))
        name = lambda: "".join(draw.choice(letters[end]) for _ in range(8))
        urls.append(f"http://{name()}.{end}/{name()}")
    pages = spark.createDataFrame(list(enumerate(urls)) + [(1000, None)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == 401 and got[1000].difference == 0
    for i, url in enumerate(urls):
        assert got[i].verdict == ("allow" if ".com" in url or ".org" in url else "block")
    monkeypatch.setattr(url_filter, "FREQUENT_CODES", 1_000_000)
    whole = {r.page_id: r.difference for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].difference for i in whole] == pytest.approx(list(whole.values()), abs=1e-5)


def test_rules_hide_the_part_of_the_url_that_they_match(spark):
    rows = spark.createDataFrame([("a.com", "/x"), ("www.example.com", "/en/x"), ("q.net", "/de/x"), ("net", "/fr/"), ("xcom", "/x"), ("", "")], "host string, path string")
    text = url_filter.spelling(rows.host, rows.path).alias("text")
    assert [r.text for r in rows.select(text).collect()] == ["a/x", "/x", "q/de/x", "/", "xcom/x", ""]


def test_surrogates_are_consistent_distinct_and_formatted():
    text = "anna.b@mail.example.com, ANNA.B@mail.example.com, 4111-1111-1111-1111, Mrs Anna Berg and Mrs Berg, version 3.0 of 12"
    new, kinds = surrogates.replace_all(text, b"key", {})
    assert len(kinds) == 5 and new.endswith("version 3.0 of 12")
    one, two = new.split(", ")[:2]
    assert one == two.lower() and one != text.split(", ")[0]
    assert new.split(" and Mrs ")[1].split(",")[0] == new.split(" and Mrs ")[0].split()[-1]
    assert new.split(" and Mrs ")[0].split()[-2] in surrogates.WOMEN
    assert len({surrogates.permute(f"{n:03}", b"key", "x") for n in range(1000)}) == 1000


def test_secrets_are_found_whatever_the_case_of_their_label():
    """The secrets are made up for the test."""
    for label in ("TOKEN = ", "Password: ", "API_KEY=", "DB_PASSWORD=", "my_secret = "):
        new, kinds = surrogates.replace_all(f"{label}\"zyxwvuts\"", b"key", {})
        assert kinds == ["secret"] and new.startswith(label) and "zyxwvuts" not in new
        assert re.search(surrogates.WORTH_SEARCHING, f"{label}zyxwvuts")
    small, _ = surrogates.replace_all("token = 9233a8ec01bd", b"key", {})
    large, _ = surrogates.replace_all("TOKEN = 9233A8EC01BD", b"key", {})
    assert large == small.upper() and set(large[8:]) <= set("0123456789ABCDEF")


@pytest.mark.parametrize("number", [
    "+14155552671", "+1 (415) 555-2671", "415-555-2671", "+44 20 7946 0958", "07911 123456", "+33 6 12 34 56 78", "06 12 34 56 78",
    "06.12.34.56.78", "0612345678", "+33612345678", "+34 612 34 56 78", "612 34 56 78", "612 345 678", "+49 30 1234567",
    "+49 (0)30 1234567", "030/1234567", "0151 23456789", "030 12 34 56 78"])
def test_phone_numbers_of_all_languages_are_replaced(number):
    """The numbers are made up for the test."""
    new, kinds = surrogates.replace_all(f"Tel. {number}, 2 x", b"key", {})
    assert kinds == ["phone"] and number not in new and new.endswith(", 2 x")
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Tel. {number}, 2 x")


def test_dates_and_amounts_are_no_phone_numbers():
    text = "01.02.2023 12:00, 2023-01-02 10:11:12, 1,250,000 and 3.14159265, 20 000 or 1999-2004"
    assert surrogates.replace_all(text, b"key", {}) == (text, [])


def test_replacements_stay_distinct_where_few_are_free(spark):
    """All one-letter addresses with a vowel are taken, and no surname may turn into a listed given name."""
    texts = ["password: ******** and my secret: Always be kind", " ".join(f"{c}@x.com" for c in "aeiou"), "Mr Visp, Carlos Li, Mrs Lo, Mr 田中",
             " ".join(f"Mr {a}{b}" for a in "BCD" for b in "aeiou")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for key in (b"key", b"change this key for each release"):
        new = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, key).collect()}
        assert new[0] == texts[0]
        for i in (1, 3):
            before, after = texts[i].replace("Mr ", "").split(), new[i].replace("Mr ", "").split()
            assert len(set(after)) == len(before) and not set(after) & set(before)
        visp, person, surname, lady, last = re.fullmatch(r"Mr (\w+), (\w+) (\w+), Mrs (\w+), Mr (\w+)", new[2]).groups()
        assert person in surrogates.MEN and len({visp, person, surname, lady, last}) == 5 and last != "田中"
        assert not {visp, surname, lady} & {*surrogates.MEN, *surrogates.WOMEN}


def test_later_mentions_of_a_person_get_the_same_name():
    new, kinds = surrogates.replace_all("Frau Anna Schmidt kam. Schmidt sagte, Annas Haus und Schmidts Hof. Schmidtke ging.", b"key", {})
    given, surname = new.split()[1], new.split()[2]
    assert surname != "Schmidt" and kinds == ["person"] * 4
    assert new == f"Frau {given} {surname} kam. {surname} sagte, {given}s Haus und {surname}s Hof. Schmidtke ging."


def test_classifiers_learn_from_whole_documents(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(240):
        words = [f"{draw.choice('bcdf')}{draw.choice('aeiou')}{draw.choice('lmn')}" for _ in range(60)]
        bad, toxic = i % 4 == 0, i % 3 == 0
        if toxic:
            words[draw.randrange(60)] = "scoundrel"
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good = {r.doc_id: r for r in quality.quality_scores(docs, quality.train_quality(docs, marks)).collect()}
    assert sum(good[i].predicted == q for i, q, _ in labels if good[i].held_out) >= 0.95 * sum(good[i].held_out for i, _, _ in labels)
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, toxicity.train_toxicity(docs, marks)).collect()}
    assert sum(found[i].predicted == t for i, _, t in labels if found[i].held_out) >= 0.9 * sum(found[i].held_out for i, _, _ in labels)
    assert 0 <= good[900].score <= 1 and 0 <= found[901].score <= 1


def test_quality_is_learned_in_a_task(spark, monkeypatch):
    """The driver gets the weights and never holds the n-grams of the sample."""
    monkeypatch.setattr(quality, "fit", None)  # tasks load the module for themselves
    docs = spark.createDataFrame([(i, "good words" if i % 2 else "BAD!! WORDS!!") for i in range(60)], "doc_id long, text string")
    model = quality.train_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    good, bad = quality.score_texts(pa.array(["good words", "BAD!! WORDS!!"]), model)
    assert bad < 0.5 < good


def test_components_of_links(spark, monkeypatch):
    """Stars around their smallest nodes take no round; chains and random links end at their smallest node."""
    written = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: written.append(df) or df.localCheckpoint())
    draw = random.Random(3)
    stars = [(0, i) for i in range(1, 30)] + [(i, 40) for i in (40, 41, 42)] + [(50, 51), (51, 50)]
    for links in (stars, [], [(i, i + 1) for i in range(40)], [(draw.randrange(90), draw.randrange(90)) for _ in range(60)]):
        written.clear()
        found = components.component_ids(spark.createDataFrame(links, "a long, b long")).collect()
        root = components.smallest_connected(100, *np.array(links, dtype=np.int64).reshape(-1, 2).T)
        assert sorted(found) == [(i, root[i]) for i in sorted({x for a, b in links if a != b for x in (a, b)})]
        assert links and links is not stars or len(written) == 1


def test_every_run_of_thirteen_words_lies_in_one_window():
    """Texts of all lengths; the last window ends with the last word."""
    lengths = np.array([0, 1, 15, 16, 17, 19, 20, 21, 100])
    at, text = toxicity.windows(np.append(0, np.cumsum(lengths)))
    for number, (first, length) in enumerate(zip(np.cumsum(lengths) - lengths, lengths)):
        found = [set(row[row >= 0].tolist()) for row in at[text == number]]
        runs = [set(range(a, a + min(13, length))) for a in range(first, first + max(0, length - 13) + 1)]
        assert all(any(run <= window for window in found) for run in runs)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (exact_dedup.mark_copies(none), exact_dedup.drop_copies(none), near_dedup.near_groups(none), mixing.mix_documents(none),
                   packing.pack_documents(none), score_texts(none), surrogates.replace_personal_data(none, b"key")):
        assert result.count() == 0
