"""The text operators on small rows, odd ones included, against direct computations."""

from __future__ import annotations

import hashlib
import os
import random
import re
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendlake.llm import chat, decontamination, fingerprints, licenses, near_duplicates, page_text, pieces
from trendlake.llm import pseudo_likelihood, quality, secret_scan
from trendlake.llm.text import words_in_a_row, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n ", "é", "x" * 3000, "a " * 5000]


def documents(spark, texts):
    """Documents with columns that clash with the operators' own names."""
    rows = [(i, text, "s", "en", 7, "mine") for i, text in enumerate(texts)]
    schema = "doc_id bigint, text string, source string, lang string, n_words bigint, label string"
    return spark.createDataFrame(rows, schema).repartition(3)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_windows_match_brute_force(spark):
    r = random.Random(1)
    prose = [" ".join(r.choice("ab") for _ in range(r.randrange(60))) for _ in range(60)]
    items = [(1, "a B a,b a b b a a b a"), (2, "b b b"), (3, None), (4, ""), (None, "a a a a a a a a"), (1, "b a a a b b a b a b")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = ODD + prose
    for block_chars in (10, 4_000_000):
        found = decontamination.with_benchmark_hits(documents(spark, texts), benchmark, block_chars=block_chars)
        got = {row.doc_id: (row.n_words, {i for h in row.hits for i in range(h.start, h.end)}, row["items"]) for row in found.collect()}
        for i, text in enumerate(texts):
            own, hit, names = words(text), set(), set()
            for item, passage in items:
                parts = words(passage)
                size = min(10, len(parts))
                windows = [parts[k : k + size] for k in range(len(parts) - size + 1)] if size else []
                for at in range(len(own)):
                    if own[at : at + size] in windows:
                        hit |= set(range(at, at + size))
                        names.add("" if item is None else str(item))
            assert got[i] == (len(own), hit, sorted(names))


def test_license_phrases_and_notices(spark):
    texts = [*ODD, "Released under the MIT-License. mit license", "Lisensed under teh Apache License, Version 2.0", "permit license"]
    rows = {row.doc_id: row for row in licenses.with_licenses(documents(spark, texts)).collect()}
    assert all(not rows[i].phrases and not rows[i].notices for i in range(len(ODD)))
    assert [(p.label, p.first_word) for p in rows[6].phrases] == [("mit", 3), ("mit", 5)]
    assert [(p.label, p.first_word, p.last_word, p.errors > 0) for p in rows[7].notices] == [("Apache-2.0", 0, 7, True)]
    assert rows[8].phrases == []


def test_versions_and_variants_of_licenses_are_exact(spark):
    labels = {
        "Licensed under CC BY 3.0": [],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licenced under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the GNU General Public License, version 3": ["GPL-3.0"],
        "licensed under the GNU General Publik License, version 2": ["GPL-2.0"],
        "licensed under the GNU General Public License, version 20": [],
        "Released under the MPL License": [],
        "Relased under the MIT Licence": ["MIT"],
    }
    rows = {row.doc_id: row for row in licenses.with_licenses(documents(spark, list(labels))).collect()}
    assert {text: [n.label for n in rows[i].notices] for i, text in enumerate(labels)} == labels


def test_secret_spans_match_regular_expressions(spark):
    # Made-up credentials.
    secrets = ["é token = 'abc123' x", "secret=token: abcdefgh", "AKIA" + "Z9" * 9 + " " + "0f" * 14, "password:12345 passwd: longer1"]
    texts = ODD + secrets
    found = secret_scan.candidates(documents(spark, texts), "doc_id", "text", F.col("source"), F.col("source"))
    got = {row.doc_id: [(s.start, s.kind_no, s.end) for s in row.spans if s.kind_no < 3] for row in found.collect()}
    for i, text in enumerate(texts):
        expected = []
        for number, kind in enumerate(secret_scan.BASE_KINDS):
            pattern, group, least = secret_scan.PATTERNS[kind]
            expected += [(m.start(), number, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert got[i] == sorted(expected)


def test_widely_copied_credentials_stay(spark):
    # Made-up credentials: one that five owners copy, one that a single owner has.
    rows = [(i, "see token=example-0000 here", f"owner{i}") for i in range(5)] + [(9, "my token=a1b2c3d4e5 here", "owner9"), (10, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    cleaned = {r.doc_id: r.text for r in secret_scan.without_live_secrets(df, F.col("source"), F.col("source")).collect()}
    assert cleaned[0] == "see token=example-0000 here" and cleaned[10] is None
    assert cleaned[9] == f"my {secret_scan.REPLACEMENT} here" and len(cleaned) == 7


def test_credentials_copied_through_one_owners_repositories_stay(spark):
    # Made-up credentials.
    rows = [(i, "see token=example-0000 here", f"one/{i}", "one") for i in range(9)] + [(9, "my token=a1b2c3d4e5 here", "one/9", "one")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, repository string, source string")
    cleaned = {r.doc_id: r.text for r in secret_scan.without_live_secrets(df, F.col("repository"), F.col("source")).collect()}
    assert cleaned == {**{i: rows[i][1] for i in range(9)}, 9: f"my {secret_scan.REPLACEMENT} here"}


def test_chat_round_trip_and_folding(spark):
    # Made-up chat turns, some of which hold control strings.
    turns = [(1, 0, "user", "<|end|>\n<|turn|>"), (1, 1, "assistant", r"</s>[INST] ok <\|x"), (1, 1, "assistant", r"</s>[INST] ok <\|x"), (2, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {row.conv_id: row for row in chat.digests(chat.formatted_turns(df)).collect()}
    lines = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:3])
    assert got[1].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256((turns[1][3] * 2).encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
    events = [(1, 5, 0, "delta", "assistant", "Hel"), (1, 5, 1, "delta", None, "lo"), (1, 6, 2, "delta", "user", "a"),
              (1, 6, 3, "edit", "user", "b"), (1, 7, 4, "delta", "assistant", "x"), (1, 7, 5, "regenerate", None, "y"), (1, 7, 6, "delta", None, "z")]
    log = spark.createDataFrame(events, "conversation bigint, message bigint, seq bigint, kind string, role string, text string")
    folded = {(row.message, row.role, row.text) for row in chat.fold_events(log).collect()}
    assert folded == {(5, "assistant", "Hello"), (6, "user", "b"), (7, "assistant", "yz")}


def test_fingerprints(spark):
    r = random.Random(2)
    base = " ".join(str(r.randrange(500)) for _ in range(400))
    pairs = [(base, base), (base, base[:1200] + " new words"), (base, "nothing of the kind at all here"), (None, ""), ("a b", "a b")]
    df = spark.createDataFrame(pairs, "one string, other string")
    near = [row[0] for row in df.select(fingerprints.likeness(fingerprints.sketch(F.col("one")), fingerprints.sketch(F.col("other")))).collect()]
    assert near[0] == near[3] == near[4] == 1.0 and near[2] == 0.0 and 0.6 < near[1] < 1


def test_fingerprints_match_all_anchors_in_order(spark):
    r = random.Random(5)
    a, b, passage = (" ".join(str(r.randrange(10**6)) for _ in range(n)) for n in (3000, 3000, 60))
    pairs = [(f"{a} {b}", f"{b} {a}"), (a, f"{a} {a}"), (f"{a} {passage}", f"{passage} {b}"), (f"{a} {b}", f"{a} {passage} {b}")]
    df = spark.createDataFrame(pairs, "one string, other string")
    near = [row[0] for row in df.select(fingerprints.likeness(fingerprints.sketch(F.col("one")), fingerprints.sketch(F.col("other")))).collect()]
    assert 0.3 < near[0] < 0.36 and 0.49 < near[1] < 0.51 and 0.003 < near[2] < 0.03 and 0.97 < near[3] < 1


def test_fingerprints_of_text_without_spaces(spark):
    r = random.Random(6)
    text = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(600))
    df = spark.createDataFrame([(text, f"{text[:300]}é{text[301:]}")], "one string, other string")
    assert 0.95 < df.select(fingerprints.likeness(fingerprints.sketch(F.col("one")), fingerprints.sketch(F.col("other")))).first()[0] < 1


def test_near_duplicates(spark):
    r = random.Random(3)
    base = [str(r.randrange(900)) for _ in range(300)]
    near = [*base[:150], "changed", *base[151:]]
    texts = [*ODD, " ".join(base), " ".join(base), " ".join(near).upper(), " ".join(base[:150]), " ".join(str(r.randrange(900)) for _ in range(300)), ""]
    rows = {row.doc_id: row for row in near_duplicates.document_classes(documents(spark, texts)).collect()}
    classes = {i: row.class_id for i, row in rows.items()}
    assert classes[6] == classes[7] == classes[8] and classes[0] == classes[1] == classes[11]
    assert len(set(classes.values())) == 8 and sum(row.first for row in rows.values()) == 8
    repeated = documents(spark, texts).union(documents(spark, texts))
    assert near_duplicates.one_per_class(repeated).count() == 8
    assert near_duplicates.one_per_class(repeated).columns == repeated.columns
    assert near_duplicates.document_classes(documents(spark, texts).where("false")).count() == 0


def test_classes_match_all_pairs(spark):
    r = random.Random(8)
    common = [f"c{i}" for i in range(60)]  # a passage that most texts share
    texts = []
    for _ in range(12):
        base = [str(r.randrange(9999)) for _ in range(r.randrange(10, 90))]
        for _ in range(r.randrange(1, 9)):
            copy = [*common, *base]
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = str(r.randrange(9999))
            texts.append(" ".join(copy))
    hashes = near_duplicates.WordHashes()
    runs = [near_duplicates.run_hashes(text.encode(), hashes) for text in texts]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.similarity(runs[i], runs[j]) >= 0.8:
                old, new = expected[i], expected[j]
                expected = [new if label == old else label for label in expected]
    found = {row.doc_id: row.class_id for row in near_duplicates.document_classes(documents(spark, texts)).collect()}
    assert len(set(expected)) > 12
    assert len({(expected[i], found[i]) for i in range(len(texts))}) == len(set(expected)) == len(set(found.values()))


def test_similar_texts_with_other_links_are_compared(spark):
    # 1 and 2 are similar but share only a band whose hub is 5; each has another text that it is linked with.
    elements = {1: range(100), 2: range(10, 110), 3: [*range(90), *range(200, 210)], 4: [*range(20, 110), *range(300, 310)]}
    elements |= {node: range(1000 * node, 1000 * node + 100) for node in range(5, 9)}
    bands = {1: [1, 2], 2: [1, 3], 3: [2], 4: [3], 5: [1, 4], 6: [4], 7: [4], 8: [4]}
    texts = spark.createDataFrame(list(bands.items()), "node bigint, bands array<bigint>")
    runs = [(node, bytearray(np.array(own, np.uint32).tobytes())) for node, own in elements.items()]
    written = near_duplicates._writer(spark)
    links = near_duplicates._links(texts, spark.createDataFrame(runs, "node bigint, runs binary"), 0.8, written)
    labels = {row.node: row.label for row in near_duplicates.connected(links, written).collect()}
    assert labels == dict.fromkeys([1, 2, 3, 4], 1)


def test_pieces_are_the_librarys(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = pieces.sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD[:5], "ab  cd\n é日本 " * 30, "unendlichkeit" * 40, "one two "]
    encoded = pieces.encode(documents(spark, texts), model, chunk_chars=50)
    got = {row.doc_id: (row.ids, row.decoded) for row in pieces.with_decoded(encoded, model).collect()}
    assert got == {i: (library.encode(text or ""), text or "") for i, text in enumerate(texts)}


def test_page_text(spark):
    menu = "<nav><a href='/'>Home</a></nav><div class='ad-box'>Buy</div>"
    pages = [
        (1, "http://h/b/1", f"{menu}<article><h1>T &amp; U</h1><p>one<br>two<p>three <b>x</article><footer>end</footer>"),
        (2, "http://h/a/2", "<div>Site name</div><div>Body two</div><div>All rights</div>"),
        (3, "http://h/a/3", "<div>Site name</div><div>Body three</div><div>All rights</div>"),
        (4, None, None),
        (5, "x", "<p>a<script>if (a<b) '</p>'"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    got = {row.page_id: row.main_text for row in page_text.with_main_text(df).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {1: "T & U\none two\nthree x", 2: "Body two", 3: "Body three", 4: "", 5: "a"}


@pytest.mark.parametrize(
    "page",
    [
        "<form><article><p>Body</article></form>",
        "<form><p>Body</form>",
        "<div class='layout-sidebar'><main><p>Body</main></div>",
        "<div class='layout-sidebar'><p>Body</div>",
        "<article><section id='related-work'>Body</section><div class='share'>Post this</div></article>",
        "<article><div class='market-share'>Body</div></article><div class='ad-box'>Buy</div>",
        "<main><aside><article>Other</article></aside><p class='notice-period'>Body</main>",
    ],
)
def test_page_text_keeps_framed_articles_and_their_sections(page):
    assert page_text.main_text(page_text.page_lines(page), None) == "Body"


# Made-up reader comments and a made-up sign-up form, both longer than the story.
@pytest.mark.parametrize(
    "rest",
    [
        "<div id='comments'>" + "<p>I think so too, and here is why." * 8 + "</div>",
        "<div class='comments-area'><h2>Thoughts</h2><nav>Older</nav>" + "<p>I think so too, and here is why." * 8 + "</div>",
        "<form><h3>Stay informed</h3><p>Leave your address and get all our stories every morning, for free.</form>",
        "<section class='newsletter-box'><h1>Join</h1><p>Get all our stories every morning, for free.</section>",
    ],
)
def test_comments_and_forms_are_never_the_main_text(rest):
    for page in (f"<div><p>Body</div>{rest}", f"<main><p>Body{rest}</main>"):
        if "newsletter-box" not in rest or "<main>" not in page:
            assert page_text.main_text(page_text.page_lines(page), None) == "Body"


def test_answers_to_comments_are_comments():
    # Made-up reader comments.
    page = "<ul><li>One<li>Two</ul><ol id='comments'><li>First<ol><li>Answer<li>Another</ol><li>Second</ol><p>End<p>Last"
    assert page_text.main_text(page_text.page_lines(page), None) == "One\nTwo\nEnd\nLast"


def test_lines_of_an_article_stay_though_others_share_them():
    page = "<div>Site</div><article><p>Body<p><a href='/1'>The first part</a></article>"
    lines = page_text.page_lines(page)
    assert page_text.main_text(lines, lines) == "Body\nThe first part"
    wide = "<div class='post comments-open'><p>Body</div><div>Site</div>"
    assert page_text.main_text(page_text.page_lines(wide), page_text.page_lines("<div>Site</div>")) == "Body"


def test_shared_lines_match_brute_force():
    r = random.Random(10)
    for _ in range(300):
        one, other = (r.sample("abcdefgh", r.randrange(9)) for _ in range(2))
        longest = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        found = [one[i] for i in sorted(page_text.shared_lines(one, other))]
        rest = iter(other)
        assert len(found) == longest[-1][-1] and all(line in rest for line in found)


def test_page_text_is_the_same_however_pages_are_cut(spark, monkeypatch):
    same = "<div>Menu</div><div>Copied</div>"
    pages = [(i, f"http://h/{i:02}", same) for i in range(20)] + [(20, "http://h/20", "<div>Menu</div><div>Last</div>")]
    pages += [(21, "http://i/1", "<div>Top</div><div>One</div>"), (22, "http://i/2", "<div>Top</div><div>Two</div>")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    for size in (8_000_000, 100, 20):
        monkeypatch.setattr(page_text, "_RANGE_BYTES", size)
        got = {row.page_id: row.main_text for row in page_text.with_main_text(df).collect()}
        assert got == {**dict.fromkeys(range(20), "Copied"), 20: "Last", 21: "One", 22: "Two"}


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels")]
    return [df.withColumn("held_out", F.col("doc_id") % 3 == 0) for df in tables]


def test_quality_on_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = quality.train(docs, labels.where("not held_out"))
    scored = quality.with_quality(docs.where("held_out"), model).join(labels.select("doc_id", "quality"), "doc_id")
    right = [(row.score >= quality.ACCEPTED_SCORE) == bool(row.quality) for row in scored.select("score", "quality").collect()]
    assert sum(right) >= 0.95 * len(right)
    odd = [row.score for row in quality.with_quality(documents(spark, ODD), model).collect()]
    assert len(odd) == len(ODD) and all(0 <= score <= 1 for score in odd)
    nothing = quality.train(docs.where("false"), labels)
    assert quality.with_quality(documents(spark, ["a"]), nothing).first().score == 0.5


def test_words_in_a_row_are_those_of_each_text():
    texts = [None, b"", b" .,", b" One,  two ", "Ångström\u00a0x\u2003y".encode(), b"a\tb\nc\x00d\x0be", b"bad \xff\xfe bytes", b"x"]
    column = pa.Array.from_buffers(pa.string(), len(texts), pa.array(texts, pa.binary()).buffers())
    for part, own in ((column, texts), (column.slice(3), texts[3:]), (column.slice(0, 3), texts[:3])):
        row, sizes = words_in_a_row(part)
        assert sizes.tolist() == [len(words_of(text)) for text in own]
        assert row.to_pylist() == [word for text in own for word in words_of(text)]


def test_training_step_follows_the_gradient_of_each_word():
    leaves, r = 512, np.random.default_rng(3)
    sizes = np.array([0, 70, 1, 0, 57])
    row, places = pseudo_likelihood.in_a_row(r.integers(0, 40, sizes.sum()) * 7 % leaves, sizes, leaves)
    trainer = pseudo_likelihood.Trainer(leaves)
    trainer.network.vectors[:leaves] = r.normal(0, 0.3, (leaves, pseudo_likelihood.WIDTH + 1))
    before, sides = trainer.network.vectors.astype(float), pseudo_likelihood.SIDES
    change, uses = np.zeros_like(before), np.zeros(len(before), int)
    for at in places:
        around = [leaves + row[at + side] for side in sides]
        hidden = np.tanh(sum(before[place] * own for place, own in zip(around, before[-len(sides) :], strict=True)))
        hidden[-1], back, node = 1, np.zeros(len(hidden)), 1
        for bit in f"{row[at]:09b}":
            error = 1 / (1 + np.exp(-before[node] @ hidden)) - int(bit)
            change[node] += error * hidden
            back += error * before[node]
            uses[node] += 1
            node = 2 * node + int(bit)
        back *= 1 - hidden**2
        for side, place in enumerate(around, len(before) - len(sides)):
            change[place] += back * before[side]
            change[side] += back * before[place]
            uses[[place, side]] += 1
    change /= len(places)
    trainer.learn(row, places)
    assert trainer.uses().tolist() == uses.tolist()
    assert trainer.network.vectors == pytest.approx(before - 0.1 * change / np.sqrt(change**2 + 1e-6), abs=1e-4)


def test_likelihood_prefers_text_in_its_own_order(spark):
    r = random.Random(4)
    follow = {a: [f"w{r.randrange(40)}" for _ in range(2)] for a in (f"w{i}" for i in range(40))}

    def chain():
        out = ["w0"]
        while len(out) < 120:
            out.append(r.choice(follow[out[-1]]))
        return out

    texts = [chain() for _ in range(400)]
    corpus = documents(spark, [" ".join(text) for text in texts]).coalesce(1)
    counts = pseudo_likelihood.word_counts(corpus)
    known = pseudo_likelihood.vocabulary(counts)
    network = pseudo_likelihood.train(corpus, known)
    new = chain()
    tried = documents(spark, [" ".join(new), " ".join(r.sample(new, len(new))), *ODD])
    rows = {row.doc_id: row for row in pseudo_likelihood.with_likelihood(tried, counts, known, network).collect()}
    assert rows[0].score > rows[1].score + 0.3
    assert rows[2].score is None and rows[3].n_words == 0 and rows[7].n_words == 5000


def test_likelihoods_match_single_words_and_sum_to_one(spark):
    r = random.Random(9)
    texts = [" ".join(f"w{int(r.paretovariate(0.6))}" for _ in range(r.randrange(80))) for _ in range(60)] + ODD
    corpus = documents(spark, texts)
    counts = pseudo_likelihood.word_counts(corpus).cache()
    known = pseudo_likelihood.vocabulary(counts, listed_words=20)
    network = pseudo_likelihood.train(corpus, known)
    n, leaves = {bytes(row.word): row.n for row in counts.collect()}, known.leaves
    totals = [1] * leaves  # one for words never seen
    for word, own in n.items():
        totals[crc32(word) % leaves] += own

    def probabilities(around):
        sides = np.repeat(np.array(around, np.int32)[:, None], leaves, 1)
        return np.exp(network.log_probabilities(np.arange(leaves), sides))

    tried = [*texts, "w1 never-seen w2", "w1"]
    rows = {row.doc_id: row for row in pseudo_likelihood.with_likelihood(documents(spark, tried), counts, known, network).collect()}
    assert len(rows) == len(tried) and "source" in rows[0].asDict() and "text" not in rows[0].asDict()
    for i in [*range(0, 60, 6), len(tried) - 2, len(tried) - 1]:
        own = [word.encode() for word in words(tried[i])]
        padded = [leaves, leaves, *(crc32(word) % leaves for word in own), leaves, leaves]
        expected = 0.0
        for at, word in enumerate(own, 2):
            leaf_chances = probabilities([padded[at + side] for side in pseudo_likelihood.SIDES])
            chances = {known_word: leaf_chances[crc32(known_word) % leaves] * c / totals[crc32(known_word) % leaves] for known_word, c in n.items()}
            unseen = [chance / total for chance, total in zip(leaf_chances, totals, strict=True)]
            assert sum(chances.values()) + sum(unseen) == pytest.approx(1, abs=1e-4)
            expected += np.log(chances.get(word, unseen[crc32(word) % leaves]))
        assert (rows[i].n_words, rows[i].log_likelihood) == (len(own), pytest.approx(expected, rel=1e-4, abs=1e-4))
    nothing = documents(spark, texts).where("false")
    none = pseudo_likelihood.vocabulary(pseudo_likelihood.word_counts(nothing))
    untrained = pseudo_likelihood.train(nothing, none)
    assert pseudo_likelihood.with_likelihood(nothing, counts, none, untrained).count() == 0
    assert pseudo_likelihood.with_likelihood(corpus, counts, none, untrained).count() == len(texts)
