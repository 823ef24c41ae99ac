"""Text operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

import base64
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from kpiwatch.llm import (
    byte_bpe,
    decontamination,
    html_text,
    nearest_vectors,
    personal_data,
    repeated_passages,
    simhash,
    token_counts,
    toxicity,
)
from kpiwatch.llm.common import text_session
from kpiwatch.llm.suffix_array import suffix_array
from kpiwatch.sources.tables import shared_dir

DOCS = "doc_id long, text string, tokens string, fingerprint string, spans string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)


def table(spark, texts, ids=None):
    """Documents whose other columns have names that the operators use themselves."""
    text_session(spark)
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in zip(ids, texts, strict=True)], DOCS)


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " ", "\n\n  a", "Zoë's 12 naïve   cafés!!", "日本語 текст 🙂🙂", "a" * 3000, "\x00\x1f x", words(1, 3000), words(1, 3000)]


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    with open(VOCABULARY, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = table(spark, ODD)
    tokens = {r.doc_id: r.tokens for r in byte_bpe.encode_documents(docs, VOCABULARY).collect()}
    digests = {r.doc_id: r for r in byte_bpe.round_trip(docs, VOCABULARY).collect()}
    for i, text in enumerate(ODD):
        assert tokens[i] == encoding.encode_ordinary(text or "")
        assert digests[i].n_tokens == len(tokens[i])
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.round_trip(docs.limit(0), VOCABULARY).count() == 0


def test_long_pieces_equal_tiktoken():
    """Pieces around the length from which another query merges them, runs of one letter included."""
    with open(VOCABULARY, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("a", "ab", "etaoinsr", "åßж語") for n in (7, 80, 255, 256, 257, 1500)]
    texts += [" " * 5000 + "x", "".join(rng.choices([t.decode("utf-8", "ignore") for t in ranks], k=3000))]
    bpe = byte_bpe.ByteBpe(byte_bpe.read_vocabulary(VOCABULARY))
    ids = bpe.encode(texts)
    assert ids.to_pylist() == [encoding.encode_ordinary(t) for t in texts]
    assert bpe.encode(texts[::-1]).to_pylist() == ids.to_pylist()[::-1]
    assert bpe.decode(ids) == [t.encode() for t in texts]


def test_contamination_equals_brute_force(spark):
    items = [words(5, 30), "Short ITEM here", words(6, 10), None, "", "é"]
    leak = words(5, 30).upper().split()
    texts = [words(9, 50) + ", " + " ".join(leak[3:15]) + ". " + words(8, 9), "a short item: here; short-item here", " ".join(leak[:9]),
             words(6, 10) * 2, None, "", "É é", words(6, 10)]
    text_session(spark)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = {r.doc_id: r for r in decontamination.contamination(table(spark, texts), bench).collect()}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, t in enumerate(items):
            w = split(t)
            for at in range(max(1, len(w) - 9) if w else 0):
                window = w[at : at + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(own), len(hit), sorted(found)), i
    clean = decontamination.remove_contaminated(table(spark, texts), bench)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if not r.contaminated}
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(table(spark, texts), bench).collect()}
    assert "short item" not in cut[1].lower() and cut[4] is None
    assert decontamination.contamination(table(spark, texts), bench.limit(0)).where("contaminated").count() == 0


def test_contamination_stays_with_its_own_text(spark):
    texts = [words(5, 12), words(1, 30), words(5, 12) + " tail", words(2, 30), words(3, 30)]
    docs = table(spark, texts, [None, None, 7, 7, 8])
    bench = spark.createDataFrame([(0, words(5, 12))], "item_id long, text string")
    clean = {texts[1], texts[3], texts[4]}
    assert {r.text for r in decontamination.remove_contaminated(docs, bench).collect()} == clean
    assert {r.n_words for r in decontamination.contamination(docs, bench).where("contaminated").collect()} == {12, 13}
    assert clean < {r.text for r in decontamination.remove_passages(docs, bench).collect()}


def test_near_duplicates_equal_brute_force(spark):
    base = words(3, 400).split()
    texts = [None, "", "one two", "ONE  two"] + [words(s, 60) for s in range(20)]
    for i in range(40):
        base[i * 7] = f"new{i}"
        texts.append(" ".join(base))
    ids = [*range(100, 100 + len(texts) - 1), None]
    rows = simhash.near_duplicates(table(spark, texts, ids)).collect()
    marks = {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows}
    assert marks[100] == marks[101] == 0 and marks[102] == marks[103]
    parent = {i: i for i in marks}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(marks, 2):
        if (marks[a] ^ marks[b]).bit_count() <= 3:
            a, b = sorted((root(a), root(b)), key=lambda i: math.inf if i is None else i)
            parent[b] = a
    assert {r.doc_id: r.component_id for r in rows} == {i: root(i) for i in marks}
    kept = simhash.keep_one_of_each(table(spark, texts + texts[:1], ids + ids[:1])).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(i) for i in marks if root(i) == i)


def test_one_of_each_group_stays_without_unique_ids(spark):
    texts = [words(s, 60) for s in range(12)]
    ids = [None] * 5 + [7] * 5 + [8, 9]
    docs = table(spark, texts + [texts[0], texts[5], texts[10], texts[11]], ids + [None, 7, None, 3])
    kept = simhash.keep_one_of_each(docs).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(zip(ids[:11] + [3], texts, strict=True))


def test_toxicity_learns_from_labels(spark):
    # Made-up texts: a label follows from one of three made-up insults.
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        own = words(i, rng.randrange(5, 200)).split()
        if i % 4 == 0:
            own.insert(rng.randrange(len(own)), rng.choice(["grumbol", "Zwackel,", "FLUNZ!"]))
        texts.append(" ".join(own))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts[:600], np.array(labels[:600]))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(table(spark, texts[600:] + [None, ""]), model).collect()}
    right = sum((scores[i] >= toxicity.THRESHOLD) == bool(y) for i, y in enumerate(labels[600:]))
    assert right / 300 > 0.95
    assert scores[300] == scores[301] and all(0 <= s <= 1 for s in scores.values())
    untrained = toxicity.train([], np.array([]))
    assert toxicity.toxicity_scores(table(spark, texts[:2]), untrained).count() == 2


def test_toxicity_thresholds_follow_the_true_shares(spark):
    # Made-up texts, one in twenty toxic: "grumbol" is in all toxic and a fifth of the clean ones, "zwackel" in most toxic ones.
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(6000):
        toxic = i % 20 == 0
        own = words(i, 20).split() + ["grumbol"] * (toxic or rng.random() < 0.2) + ["zwackel"] * (toxic and rng.random() < 0.7)
        texts.append(" ".join(own))
        labels.append((i, int(toxic)))
    docs = table(spark, texts)
    model = toxicity.fit_labelled(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), sample_rows=150)
    found = toxicity.toxicity_scores(docs, model).where(f"score >= {toxicity.THRESHOLD}").count()
    assert 150 < found < 350


def test_personal_data_formats_and_cues(spark):
    # Made-up contact data. The cue "call me" is learned from full numbers and finds short ones.
    seeds = [f"x{i} call me +49 30 12345{i:02d} soon" for i in range(12)]
    texts = seeds + ["please call me 555-0199 now", "room 555-0199 now", None, "", "a.b+c@d-e.co.uk@x 1.2.3.4.5 1.2.3.999",
                     "4111 1111 1111 1111, 4111111111111112", "+1 (2) 3", "9" * 5000]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert spans[0] == [("phone", 11, 25)]
    assert spans[12] == [("phone", 15, 23)] and spans[13] == [] and spans[14] == [] and spans[15] == []
    assert spans[16] == [("email", 0, 15), ("ip", 18, 25)]
    assert spans[17] == [("card", 0, 19)] and spans[18] == [] and spans[19] == []
    clean = {r.doc_id: r for r in personal_data.redact(table(spark, texts)).collect()}
    assert clean[12].text == "please call me [PHONE] now" and clean[14].text is None and clean[0].spans == "y"


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in rng.normal(0, 0.3, 8)] for _ in range(300)]
    vectors[10:40] = [vectors[10]] * 30
    vectors += [None, [None] * 8, [float("nan")] * 8, [1e12] * 8, [0.5] * 3]
    text_session(spark)
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, v int")
    got = nearest_vectors.nearest(df, df["vec_id"] % 7 == 3).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 7 == 3):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want
    assert nearest_vectors.nearest(df.limit(0), df["vec_id"] == 0).count() == 0


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><p>Site name, with, many, commas in it for points</p></header>
      <div class="sidebar"><p>Read this, and this, and that, it is all very long text here</p></div>
      <article><h1>Title &amp; more</h1><p>First   paragraph,<br>with a break, and <a href="#">a link</a>.<p>Second<script>no()</script> one.
      <div class="comments"><p>Nice, really nice, article, thanks for it!</p></div></article><footer>End, of, page</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst paragraph, with a break, and a link.\nSecond one."
    plain = "<div id=menu><a href=x>one, two, three</a></div><div id=c><p>Some long sentence, with a comma.</p><p>Another long one, too.</p></div>"
    assert html_text.main_text(plain) == "Some long sentence, with a comma.\nAnother long one, too."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "just text", "<a <b> 'x")][:4] == ["", "", "", "just text"]


SENTENCE = "A first sentence, long enough to count as text."


@pytest.mark.parametrize(("page", "text"), [
    (f'<div class="content with-sidebar"><p>{SENTENCE}</p></div>', SENTENCE),
    (f'<div class="sidebar"><article><p>{SENTENCE}</p></article></div>', SENTENCE),
    (f'<article><p>{SENTENCE}</p></article><div class="comments"><article><p>{SENTENCE}</p></article></div>', SENTENCE),
    (f'<form id="page"><h1>Head</h1><div><p>{SENTENCE}</p></div></form>', f"Head\n{SENTENCE}"),
    (f"<svg/><p>{SENTENCE}</p>", SENTENCE),
    (f"<svg><text>no</text></svg><p>{SENTENCE}</p>", SENTENCE),
    (f"<article><header><h1>Head</h1><p>By someone</p></header><p>{SENTENCE}</p></article>", f"Head\n{SENTENCE}"),
    (f'<div class="site-header"><p>{SENTENCE}</p></div><div><p>Yes, this.</p></div>', "Yes, this."),
    (f"<div><div><h1>Head</h1><p>{SENTENCE}</p><p>{SENTENCE}</p><ul><li>one</li></ul></div></div><div><p>Ads, more</p></div>",
     f"Head\n{SENTENCE}\n{SENTENCE}\none"),
])
def test_main_text_of_unusual_pages(page, text):
    assert html_text.main_text(page) == text


def test_main_text_of_deep_pages():
    deep = "<div>" * 20000 + SENTENCE + "</div>" * 20000
    assert html_text.main_text(deep) == SENTENCE


def test_pages_keep_odd_rows(spark):
    text_session(spark)
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", f"<p>{SENTENCE}</p>", "x"), (None, "u", "", None)],
                                  "page_id long, url string, html string, text string")
    got = html_text.extract_text(pages)
    assert sorted((r.text, r.n_chars) for r in got.collect()) == [("", 0), ("", 0), (SENTENCE, len(SENTENCE))]
    assert html_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("sorted_contexts", [1024, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, sorted_contexts):
    monkeypatch.setattr(repeated_passages, "SORTED_CONTEXTS", sorted_contexts)
    passage = words(7, 60)
    texts = [words(s, 40) + passage[s : 230 + 2 * s] + words(50 + s, 30) for s in range(8)]
    texts += [None, "", "ab" * 300, "é" * 150, passage, passage, words(99, 200), words(98, 2) + passage]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(table(spark, texts)).collect()}
    for i, d in enumerate(data):
        gone = set()
        for at in range(len(d) - 199):
            if seen[d[at : at + 200]] > 1:
                gone |= set(range(at, at + 200))
        assert bytes(rows[i].kept) == bytes(b for at, b in enumerate(d) if at not in gone), i
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(d), len(gone))
        assert rows[i].n_spans == sum(at - 1 not in gone for at in gone)


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(2000):
        text = bytes(rng.choice(b"abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("block", [3, 10, 5000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    text_session(spark)
    rng = np.random.default_rng(1)
    files = {n: rng.integers(0, 6, n).astype("<u2") for n in (0, 1, 7, 100, 1001)}
    for n, ids in files.items():
        ids.tofile(tmp_path / f"{n}.bin")
    rows = token_counts.token_counts(spark, str(tmp_path), 5, block_tokens=block).collect()
    for n, ids in files.items():
        ends = [*np.flatnonzero(ids == 5), *([n] if n and ids[-1] != 5 else [])]
        starts = [0, *(e + 1 for e in ends)][: len(ends)]
        want = [(i, s, e - s) for i, (s, e) in enumerate(zip(starts, ends, strict=True))]
        assert sorted((r.document, r.first_token, r.n_tokens) for r in rows if r.file.endswith(f"/{n}.bin")) == want


def test_pipeline_keeps_columns_and_takes_odd_rows(spark, tmp_path):
    texts = [words(s, 50) for s in range(30)] + [words(3, 50), None, "", "mail me@example.org " + words(70, 20), words(71, 20) + " " + words(5000, 12)]
    docs = spark.createDataFrame([(i, t, None, "src", 3) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, words(5000, 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
    found = {r.doc_id: r.text for r in kept.collect()}
    assert set(found) == set(range(len(texts))) - {30, 32, 34}
    assert found[33].startswith("mail [EMAIL] ")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(found)


def test_filters_keep_columns_named_like_their_own(spark):
    names = ["hit_id", "hit_hash", "hit_spans", "own_id", "own_hash", "rows", "first"]
    text_session(spark)
    docs = spark.createDataFrame([(i, t, *names) for i, t in enumerate([words(1, 40), words(1, 40), words(2, 40), None])],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(0, " ".join(words(2, 40).split()[5:15]))], "item_id long, text string")
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == [0, 2, 3]
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()) == [0, 1, 3]
    cut = {r.doc_id: r for r in decontamination.remove_passages(docs, items).collect()}
    assert len(cut[2].text.split()) == 30 and cut[2].hit_spans == "hit_spans" and cut[0].text == words(1, 40)


def test_addresses_with_very_long_numbers():
    zeros = "0" * 5000
    assert personal_data.base_spans(f"{zeros}.1.1.1 {zeros}1.{zeros}.2.3 1.2.3.{'9' * 5000}") == [(0, 1, 5006), (5007, 1, 15013)]
