"""Operators on documents against plain re-computations of their results, on
small made-up rows with nulls, empty and odd texts, repeats and clashing names.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm import bpe, jaccard, language, main_text, packing, quality, secrets, token_files, toxicity
from tablewright.llm.batches import text_parts
from tablewright.llm.tokens import TextEncoder

ODD = [None, "", " \n\t ", "42 %", "a", "é" * 3000, "x " * 2000, "İıß ΑΣ \x1c\x85 <|endoftext|> 中😀\0", "same text here", "same text here"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts):
    """Documents with extra columns named like the operators' own."""
    rows = [(n, t, "x", n, None) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n long, spans string")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_language_mixture(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ter", "ein"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(n, text(lang, 50), lang) for n, lang in enumerate(["aa", "bb"] * 20)]
    model = language.train(spark.createDataFrame(rows + [(99, None, "aa"), (100, "x", None)], "doc_id long, text string, lang string"))
    texts = [text("aa", 40), text("bb", 3), text("aa", 30) + " " + text("bb", 10), *ODD]
    found = {r["doc_id"]: r for r in language.detect(_docs(spark, texts), model).collect()}
    assert [found[n]["language"] for n in range(7)] == ["aa", "bb", "aa", "und", "und", "und", "und"]
    assert set(found[0]["shares"]) == {"aa"} and found[2]["shares"]["bb"] == pytest.approx(0.25, abs=0.03)
    assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found.values())
    empty = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["language"] for r in language.detect(_docs(spark, texts), empty).collect()} == {"und"}


# Made-up credentials.
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2
RANDOM = "q7Zx0Lm9TtVb3KsYc8Wd2FgHj5RnPa6Ue1XiOoQ4"


def test_secrets(spark):
    texts = [f"é Token = 'abc123' {KEY} {HEX}", "secret: token: abcdefgh", f"see {RANDOM} here",
             "abcdefghijklmnopqrstuvwxyz0123456789", "thisisonlyaverylongordinarywordwithoutmeaning", *ODD]
    found = {r["doc_id"]: [tuple(s)[:3] for s in r["spans"]] for r in secrets.find_secrets(_docs(spark, texts)).collect()}
    assert found[0] == [(2, 0, 17), (19, 1, 39), (40, 2, 72)]
    assert found[2] == [(4, 3, 4 + len(RANDOM))]
    assert not any(spans for n, spans in found.items() if n not in (0, 2)) and len(found) == len(texts)
    docs = _docs(spark, texts)
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert rows.pop(0) == "é [secret]' [secret] [secret]" and rows.pop(2) == "see [secret] here"
    assert rows == {n: t for n, t in enumerate(texts) if n in rows}


def test_random_strings_are_found_at_every_length_and_document_size(spark):
    # Made-up keys, not credentials of any service.
    rng = random.Random(4)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    kinds = [("0123456789ABCDEF", 32), (upper + "234567", 32), (lower + "0123456789", 32), (upper + lower + "0123456789+/", 24)]
    words = ["usr/share/python/lib/config", "how-to-write-a-good-test", "MAX_BUFFER_SIZE_IN_BYTES", "getElementsByClassName"]
    keys = ["".join(rng.choices(letters, k=n)) for letters, n in kinds for _ in range(25)]
    large = [" ".join([*words * 75, "".join(rng.choices(upper + lower, k=40))]) for _ in range(4)]
    found = {r["doc_id"]: len(r["spans"]) for r in secrets.find_secrets(_docs(spark, [*keys, *large, " ".join(words)])).collect()}
    for first in range(0, 100, 25):
        assert sum(found[n] for n in range(first, first + 25)) >= 23
    assert [found[n] for n in range(100, 105)] == [1, 1, 1, 1, 0]


def test_quality_counts_and_cascade(spark):
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choices("ab#", k=9)) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    texts += [" ".join(f"w{k}" for k in range(40)), " ".join(f"w{k}*" for k in range(40)), *ODD]
    found = {r["doc_id"]: r for r in quality.judge(_docs(spark, texts)).collect()}
    for n, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[n])[1:6] == expected
        assert found[n]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[60]["rejected_by"] is None and found[61]["rejected_by"] == "symbols"
    slow = ("slow", lambda d: sum(range(20000)) < 0)
    assert quality.rule_order(_docs(spark, texts), [slow, ("all", lambda d: True)])[0] == 1


def test_quality_counts_of_a_large_batch_take_little_memory():
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(300)) for _ in range(4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    try:
        words = sum(len(d.words) for _, part in text_parts([batch]) for d in quality.documents(part))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 300 * len(texts) and peak < 40 << 20


def test_tokens_equal_the_library(tmp_path):
    rng = random.Random(3)
    letters = [*"abcdeinrst  '.,\n12éΣßİ中😀́\x1c\x85\xa0\0", "<|endoftext|>", "'ll", "  "]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)] + ODD[1:] + ["".join(rng.choices("ethinra", k=3000))]
    word, byte = _tokenizer("word_bpe_49k.json"), _tokenizer("byte_bpe_50k.json")
    transducer = bpe.Transducer(word)
    for path in (word, byte):
        library, encoder = Tokenizer.from_file(path), TextEncoder(path)
        for text, packed in zip(texts, encoder.encode(texts)):
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(packed, encoder.dtype).tolist() == ids
            if path == word:
                assert np.frombuffer(transducer.encode(text), "<u4").tolist() == ids
                assert "".join(transducer.decode(ids)) == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_keeps_every_token(spark):
    path = _tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(_docs(spark, ODD), path, length=100).collect()
    encoder = TextEncoder(path)
    pieces.sort(key=lambda p: (p["sequence_id"], p["offset"]))
    place = 0
    for p in pieces:
        assert p["sequence_id"] * 100 + p["offset"] == place
        place += len(p["tokens"]) // 4
    for n, packed in enumerate(encoder.encode(ODD)):
        own = sorted((p for p in pieces if p["doc_id"] == n), key=lambda p: p["start"])
        joined = np.frombuffer(b"".join(p["tokens"] for p in own), "<u4").tolist()
        assert joined == [*np.frombuffer(packed, encoder.dtype).tolist(), 0] and own[0]["doc_tokens"] == len(joined)
    assert packing.pack(_docs(spark, []), path).count() == 0


def test_hilbert_key_walks_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    key = packing.hilbert_key(grid, bits=3)
    walk = grid[np.argsort(key)]
    assert sorted(key) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_token_files_round_trip(spark, tmp_path):
    path, folder = _tokenizer("word_bpe_49k.json"), f"file://{tmp_path}/sequences"
    token_files.write_sequences(_docs(spark, ODD), folder, path, end_id=1, length=16)
    rows = sorted(token_files.read_documents(spark, folder).collect())
    encoder, place = TextEncoder(path), 0
    for (name, start, tokens), packed in zip(rows, encoder.encode(ODD), strict=True):
        assert start == place and np.frombuffer(tokens, "<u4").tolist() == [*np.frombuffer(packed, encoder.dtype).tolist(), 1]
        place += len(tokens) // 4
    uri = spark.read.parquet(f"{folder}/files").orderBy("part").first()["uri"]
    tokens, mask = token_files.SequenceReader(uri).sequence(0)
    assert len(tokens) == len(mask) == 16 and mask[0]
    token_files.write_sequences(_docs(spark, []), f"{folder}-none", path, end_id=1)
    assert token_files.read_documents(spark, f"{folder}-none").count() == 0


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage, texts = [word() for _ in range(60)], []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(6, 120))]
        for _ in range(rng.randint(1, 10)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 35))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(8, 20))]) for _ in range(80)] + ODD
    found = {r["doc_id"]: r for r in jaccard.similar_groups(_docs(spark, texts)).collect()}
    words = [WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [(found[n]["n_shingles"], found[n]["component_id"]) for n in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies</div><div id=content><h1>The  title</h1><p>First &amp; <b>longer</b>\nparagraph "
        "with quite some text in it.<p>Short.<div class=ad>Buy</div><p>Another long paragraph of prose, once more.</div>"
        "<div class='comments'><p>I disagree with all of this, it is wrong.</p></div><aside>More</aside><footer>&copy; me</footer>"
    )
    article = "The title\nFirst & longer paragraph with quite some text in it.\nShort.\nAnother long paragraph of prose, once more."
    pages = spark.createDataFrame(list(enumerate([page, None, "", "<nav>Home</nav>", "plain < text"])), "page_id long, html string")
    assert dict(main_text.extract_main_text(pages).collect()) == {0: article, 1: "", 2: "", 3: "", 4: "plain < text"}


LONG = "A sentence of ordinary prose that goes on for a while, as articles do. " * 6


@pytest.mark.parametrize(
    "body",
    [
        f"<article><h1>Title</h1><div class=body><p>{LONG}<p>{LONG}</div><p>End.</p></article>",
        f"<h1>Title</h1><article><p>{LONG}<p>{LONG}<p>End.</article>",
        f"<div><h1>Title</h1><section><p>{LONG * 9}<p>{LONG * 9}</section><section><p>{LONG}</section><p>End.</div>",
        f"<div><h1>Title</h1><p>{LONG}<blockquote>{LONG * 20}</blockquote><p>{LONG}<ul><li>One</ul><p>End.</div>",
    ],
)
def test_main_text_has_the_whole_article(body):
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/about>About</a><li><a href=/all>All</a></ul></div>"
    expected = [" ".join(t.split()) for t in re.split("<[^>]*>", body) if t.strip()]
    assert main_text.extract(f"<body>{menu}{body}{menu}").split("\n") == expected


@pytest.mark.parametrize(
    "body",
    [
        f"<div class='layout has-sidebar'><p>{LONG}<p>{LONG}</div>",
        f"<div class=sidebar-right><main><h1>Title</h1><p>{LONG}</main></div>",
        f"<div class=page-header><h1>Title</h1></div><div><p>{LONG}<h2 class=section-header>Part</h2><p>{LONG}</div>",
        "<div>" + f"<div class=elementor-widget><p>{LONG}</div>" * 5 + "</div>",
        f"<div><div class=section-header><h2>Part</h2></div><p>{LONG}<p>{LONG}</div>",
    ],
)
def test_main_text_is_not_hidden_by_a_word_in_a_class(body):
    rest = "<div class=sidebar><p>Other pages to read</div><div class=comments>" + f"<article class=comment>{LONG[:99]}</article>" * 4 + "</div>"
    expected = [" ".join(t.split()) for t in re.split("<[^>]*>", body) if t.strip()]
    assert main_text.extract(f"<body>{body}{rest}").split("\n") == expected


@pytest.mark.parametrize(
    "items",
    [
        "<ul><li class=share>Share this<li>Real one<li>Real two</ul>",
        "<ul><li>Real one<ul><li class=ad>Buy<li>Real two</ul></ul>",
        "<table><tr class=ad><td>Buy<tr><td>Real one<td>Real two</table>",
        "<table><thead class=ad><tr><th>Buy<tbody><tr><th class=share>Share<td>Real one<tr><td>Real two</table>",
        "<dl><dt class=ad>Buy<dd>Real one<dt>Real two</dl>",
    ],
)
def test_main_text_keeps_items_after_a_marked_one_without_end_tags(items):
    found = main_text.extract(f"<body><article><p>{LONG}{items}<p>{LONG}</article>").split("\n")
    assert found == [LONG.strip(), "Real one", "Real two", LONG.strip()]


def test_long_lists_without_end_tags_take_memory_in_proportion():
    parser = main_text._Blocks()
    parser.feed("<ul>" + "<li>An item of a list" * 50_000)
    parser.close()
    assert len(parser.blocks) == 50_000 and max(len(b.elements) for b in parser.blocks) == 2


def test_toxicity_by_nearest_examples(spark):
    rng = random.Random(6)
    plain, bad = [f"w{c}" for c in "abcdefghijklmnop"], ["grubbish", "nastyword", "foulness"]
    text = lambda toxic: " ".join(rng.choices(plain, k=30) + (rng.choices(bad, k=4) if toxic else []))
    rows = [(n, text(n % 5 == 0), int(n % 5 == 0)) for n in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert set(model.words) == set(bad)
    texts = [text(True), text(False), *ODD]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(_docs(spark, texts), model).collect()}
    assert scores[0] > 0.9 and all(s < 0.1 for n, s in scores.items() if n) and len(scores) == len(texts)
    vector = model.vector(toxicity.word_counts(texts[0]))
    dense = sum(weight * model.index[:, word].ravel() for word, weight in zip(*vector))
    assert model.nearest(*vector, 9)[1] == pytest.approx(np.sort(dense)[::-1][:9], abs=2e-6)
    few = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), examples_per_label=20)
    many = _docs(spark, [text(k % 2) for k in range(400)])
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(many, few).collect())
    empty = toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert {r["score"] for r in toxicity.score(_docs(spark, texts), empty).collect()} == {0.0}
