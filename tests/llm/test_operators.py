"""Text operators against brute force on small made-up rows: NULL, empty, long, tied and repeated ones."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopvalue.llm import (byte_bpe, decontaminate, licences, personal_data, pieces, quality_rules, queries, resampling, simhash,
                           token_counts, toxicity, url_filter)
from shopvalue.llm.licence_templates import MIT_GRANT, TEMPLATES

SCHEMA = "doc_id bigint, text string, id string, words string, hash bigint"
VOCABULARY = "red green blue stone river cloud Éclair naïve 中文 walk talk tree house light under over again never".split()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents, among them copies, repeated passages and odd white space."""
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choice(VOCABULARY) + str(pick.randrange(60)) for _ in range(n))
    passage = prose(40)
    rows = [(i, prose(pick.randrange(1, 90))) for i in range(60)]
    rows += [(i, f"{prose(5)}\n{passage}\n{passage} {prose(4)}") for i in range(60, 70)]
    rows += [(70, None), (71, ""), (72, " \n\t "), (73, "a"), (74, "word " * 30_000), (None, passage), (None, passage)]
    return rows + [rows[3], rows[3], (80, rows[3][1]), (81, rows[60][1] + " end")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], SCHEMA).repartition(5).cache()


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_quality_counts(docs, texts):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        return len(words), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words)
    got = quality_rules.quality_report(docs)
    assert rows_of(got.select("doc_id", "n_words", "n_repeat_words", "base_failed")) == Counter((i, *expected(t)) for i, t in texts)
    assert got.filter("base_failed and kept").isEmpty()
    kept = quality_rules.filter_by_rules(docs)
    assert kept.columns == docs.columns and kept.count() == sum(not expected(t)[2] for _, t in texts)


@pytest.mark.parametrize("broadcast_rows", [decontaminate.BROADCAST_ROWS, 15])
def test_benchmark_windows_of_all_sizes_are_found(spark, docs, texts, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    items = [(1, texts[60][1].split("\n")[1]), (2, "A"), (3, None), (4, "!"), (5, " ".join(texts[5][1].split()[2:15]).upper()), (2, "a")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {(tuple(w[i:i + 10]), str(item)) for item, t in items if (w := words(t)) for i in range(max(1, len(w) - 9))}

    def expected(text):
        w, hit, found = words(text), set(), set()
        for window, item in windows:
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
        return len(w), len(hit), tuple(sorted(found))
    got = decontaminate.contamination_report(docs, benchmark).collect()
    assert Counter((r[0], r[1], r[2], tuple(sorted(r[3]))) for r in got) == Counter((i, *expected(t)) for i, t in texts)
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(expected(t)[1] == 0 for _, t in texts)
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_fingerprints_within_three_bits_are_linked(spark):
    pick = random.Random(2)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for base in prints[:25]:
        prints.append(base ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 6))))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    table = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    close = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert rows_of(simhash.near_links(table).distinct()) == Counter(close)

    def groups(links):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root
    shared = [tuple(r) for r in simhash.near_links(table, crowded=0).collect()]
    assert groups(shared) == groups(close)


def test_one_document_of_each_near_duplicate_group_stays(docs):
    groups = simhash.near_duplicates(docs)
    assert groups.count() == docs.count()
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("root").distinct().count()


def test_personal_data_is_found_and_masked(spark):
    made_up = ("é a.b@c-d.org, 10.0.0.255, 10.0.0.256, 4539 1488 0343 6467 and 4539148803436468, +1 (974) 555-3436! "
               + "x@y.z" * 3)
    docs = spark.createDataFrame([(1, made_up), (2, None), (3, ""), (4, "7" * 20_000), (5, "1.2.3.4 " * 600)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in docs.select(
        "doc_id", personal_data.find_spans(F.coalesce("text", F.lit("")), None).alias("spans")).collect()}
    assert found[1] == [("email", "a.b@c-d.org"), ("email", "x@y.zx"), ("email", "y.zx@y.z"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"),
                        ("phone", "+1 (974) 555-3436")]
    assert found[2] == found[3] == found[4] == [] and len(found[5]) == 600
    masked = {r.doc_id: r.text for r in personal_data.mask_documents(docs).collect()}
    assert masked[1].startswith("é [email], [ip], 10.0.0.256, [card] and ") and masked[2] is None and masked[5] == "[ip] " * 600


def with_check_digit(digits: str) -> str:
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return digits + str(-total % 10)


def test_order_numbers_are_not_taken_for_cards(spark):
    """Cards, addresses and keys are made up for the test."""
    pick = random.Random(5)
    number = lambda n: "".join(pick.choice("123456789") for _ in range(n))
    code = lambda: "".join(pick.choice("abcdefGHIJK0123456789") for _ in range(28)) + "a1"
    card = lambda: with_check_digit(number(15))
    order = lambda: (c := card())[:-1] + str((int(c[-1]) + 3) % 10)
    rows = [(i, f"write to m{i}@example.org or n{i}@example.org, paid by {card()} and {card()}; " + (f"api_key = {code()}" if i % 3 == 0 else "")
             + (f" with {order()} too" if i % 12 == 1 else "")) for i in range(600)]
    found = personal_data.span_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kinds = Counter(s.kind for r in found for s in r.spans)
    assert kinds["number"] == 0 and kinds["card"] == 1200 and kinds["email"] == 1200 and kinds["secret"] == 200


def test_rare_secrets_are_learnt_from(spark):
    """Keys and long codes are made up for the test."""
    pick = random.Random(7)
    code = lambda: "".join(pick.choice("abcdefGHIJK0123456789") for _ in range(28)) + "a1"
    rows = [(i, f"see file {code()} from m{i}@example.org" + (f", token = {code()}" if i % 100 == 0 else "")) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    selector = personal_data.fit_selector(docs, max_rows=40)
    found = docs.select("doc_id", personal_data.find_spans(F.col("text"), selector).alias("spans")).collect()
    assert {r.doc_id for r in found if any(s.kind == "secret" for s in r.spans)} == set(range(0, 4000, 100))


def test_secrets_that_no_label_names_are_found(spark):
    """Keys and long words are made up for the test; only those after an equals sign are learnt from."""
    pick = random.Random(11)
    code = lambda: "".join(pick.choice("abcdefGHIJK0123456789") for _ in range(28)) + "a1"
    word = lambda: "".join(pick.choice("abcdefghijk") for _ in range(30))
    rows = [(i, f"{word()} from m{i}@example.org, " + ("token = " if i % 2 else "the token is ") + code()) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    selector = personal_data.fit_selector(docs.filter("doc_id % 2 = 1"))
    found = docs.select(personal_data.find_spans(F.col("text"), selector).alias("spans")).collect()
    kinds = Counter(tuple(s.kind for s in r.spans) for r in found)
    assert kinds["email", "secret"] >= 392 and kinds["email", "secret"] + kinds["email",] == 400  # recall 0.98, nothing else taken


def test_trees_as_expressions_score_like_the_model(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.linalg import Vectors
    pick = random.Random(3)
    points = [(x := pick.random(), y := pick.random(), float(x * y > 0.2)) for _ in range(200)]
    data = spark.createDataFrame([(Vectors.dense(x, y), x, y, c) for x, y, c in points], ["features", "x", "y", "label"])
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1).fit(data)
    own = personal_data.Selector(model.toDebugString, 0.0).score(F.array("x", "y"))
    for row in model.transform(data).select(own.alias("own"), "rawPrediction").collect():
        assert row.rawPrediction[1] == pytest.approx(2 * row.own) or row.rawPrediction[1] == pytest.approx(row.own)


def test_licence_notices(spark):
    rows = [(1, "Text.\nlicensed under the APACHE license, version 2.0"), (2, "the river is licensed"), (3, None), (4, ""),
            (5, "\n".join([MIT_GRANT.replace("software", "program", 1), "Released under the MIT License."]))]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.licences for r in got.collect()} == {1: ["Apache-2.0"], 2: [], 3: [], 4: [], 5: ["MIT"]}


def test_licence_notices_among_other_words(spark):
    gpl = next(t for n, t in TEMPLATES if n == "GPL-3.0" and t.startswith("This program")).split()
    commented = "\n".join("# " + " ".join(gpl[i:i + 11]) if i != 22 else "#\n# " + " ".join(gpl[i:i + 11]) for i in range(0, len(gpl), 11))
    rows = [(1, "This project is released under the MIT License."), (2, f"import os\n{commented}\nprint(os.name)"),
            (3, "MIT License or not. " + "river stone " * 300 + "it is released under the MIT License and " + "cloud " * 50),
            (4, "walk " * 30 + "This work is licensed, since May 2020, under the GNU General Public License, version 3. " + "talk " * 30),
            (5, "# distributed under the terms of the\n# River License")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.licences for r in got.collect()} == {1: ["MIT"], 2: ["GPL-3.0"], 3: ["MIT"], 4: ["GPL-3.0"], 5: []}


def test_only_the_best_fitting_licence_of_a_passage_is_named(spark):
    notice = ("{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License as published by "
              "the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
    texts = {notice.format("This program", "General", 2): ["GPL-2.0"], notice.format("This program", "Affero General", 3): ["AGPL-3.0"],
             notice.format("This library", "Lesser General", 2.1): ["LGPL-2.1"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
             "Text: CC BY-SA. Licensed under CC BY-SA 3.0. Code: released under the MIT License.": ["CC-BY-SA-3.0", "MIT"],
             "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"], "// SPDX-License-Identifier: ISC": ["ISC"],
             "\n".join(t for n, t in TEMPLATES if n == "BSD-3-Clause" and len(t) > 500): ["BSD-3-Clause"]}
    got = licences.find_licences(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string"))
    assert {r.doc_id: r.licences for r in got.collect()} == texts


def test_urls_are_judged_by_rules_then_by_templates(spark):
    rules = [("allow", "org/"), ("block", "a.org/bad/"), ("block", "com/")]
    urls = ["http://x.A.org/bad/1?q", "http://a.org/good", "http://a.org", "none", None, "http://b.com/1", "http://c.net/1"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("x.a.org", "/bad/1", "a.org/bad/"), ("a.org", "/good", "org/"), ("a.org", "", None), ("", "", None), ("", "", None),
        ("b.com", "/1", "com/"), ("c.net", "/1", None)]
    assert [r.verdict for r in got[:2]] == ["block", "allow"] and all(r.verdict in ("allow", "block") for r in got)

def test_urls_are_judged_by_deep_segments(spark):
    """Pages under the same dated folders differ only in their fourth segment."""
    rules = [("allow", "a.org/2024/01/15/news/"), ("block", "a.org/2024/01/15/casino/")]
    urls = [f"http://a.org/2024/{month}/15/{part}/{i}" for month in ("01", "02") for part in ("news", "casino") for i in range(30)]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()
    assert len(got) == len(urls) and all((r.verdict == "allow") == ("news" in r.path) for r in got)
    assert {r.template for r in got} == {"/*/*/*/news/*", "/*/*/*/casino/*"}


def test_branches_that_differ_by_chance_are_judged_together(spark):
    """All branches are blocked half of the time but one, which is allowed; ``new`` has no label."""
    rules = [("block", f"a.org/{part}/x") for part in ("red", "blue", "green")] + [("allow", "a.org/good/x")]
    urls = [f"http://a.org/{part}/{'x' if i % 2 else 'y'}/{i}" for part in ("red", "blue", "green", "good") for i in range(60)]
    urls += [f"http://a.org/new/{'abcdefgh'[i % 8]}" for i in range(40)] + ["http://trap.org" + "/deep" * 300] * 20
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()
    verdicts = {(r.host, r.path.split("/")[1], r.verdict) for r in got if r.rule is None and r.host == "a.org"}
    assert {v for v in verdicts if v[1] != "new"} == {("a.org", p, "allow" if p == "good" else "block") for p in ("red", "blue", "green", "good")}
    assert {r.template for r in got if r.host == "trap.org"} == {"/deep" * 300}


def test_texts_with_very_many_notices(spark):
    text = "\n\n".join([MIT_GRANT, "Licensed under CC BY 4.0."] * 1500)
    got = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert got.licences == ["CC-BY-4.0", "MIT"] and got.dice == 1.0


def test_resampling_takes_documents_with_any_other_columns(spark, tmp_path):
    """The tables are made up; the documents already have a quality column."""
    spark.createDataFrame([(i, "sun sea", None, 7) for i in range(6)], "doc_id long, text string, quality int, good int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.select_like_good_documents(spark, str(tmp_path))
    assert got.count() == 6 and got.filter("selected").count() >= 3


def test_resampling_prefers_texts_like_the_target(spark):
    pick = random.Random(6)
    say = lambda words: " ".join(pick.choice(words) for _ in range(40))
    rows = [(i, say("sun sea sand".split() if i % 2 else "tax law fee".split()), i % 10 == 1) for i in range(200)]
    docs = spark.createDataFrame(rows + [(200, None, None), (201, "", None)], "doc_id bigint, text string, good boolean")
    got = resampling.resample(docs, F.col("good"), 0.5)
    assert got.filter("selected").count() == 101
    assert got.filter("selected and doc_id % 2 = 1 and doc_id < 200").count() == 100
    values = spark.createDataFrame([(float(v),) for v in [5, 5, 1, 9, 7, 7, 7]], ["v"])
    assert [resampling.kth_largest(values, "v", k) for k in range(1, 8)] == [9, 7, 7, 7, 5, 5, 1]


def test_toxic_texts_score_higher_than_others(spark):
    """Made-up insults from a small list mark the toxic half."""
    pick = random.Random(8)
    plain = [f"{a}{b}" for a in "lo mi ra su te".split() for b in "ban dor fel gim".split()]
    def text(toxic):
        words = [pick.choice(plain) for _ in range(30)]
        return " ".join(words[:20] + ["you", pick.choice(["numbskull", "dolt"])] * toxic + words[20:])
    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(400, None, None), (401, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.fit(docs.filter("doc_id < 300"))
    held = toxicity.score(docs, model).filter("doc_id >= 300").collect()
    assert len(held) == 102 and all((r.score >= 0.7) == (r.doc_id % 2 == 1 and r.doc_id < 400) for r in held)
    assert toxicity.score(docs, toxicity.fit(docs.filter("label = 0"))).select("score").distinct().collect() == [(0.0,)]


def odd_texts() -> list[str]:
    pick = random.Random(1)
    letters = " \n\t'abcstrelvmdßéü中文🙂 \x1c\x850123.,!<|>"
    return ["".join(pick.choice(letters) for _ in range(pick.randrange(60))) for _ in range(1500)] + [
        "", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "'re 'RE 're're", "   x  ", "a" * 5000, "\n\n\nx"]


def test_token_counts_equal_the_library(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    size = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    got = token_counts.count_tokens(docs, file).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter((i, size(t)) for i, t in texts)
    with open(file, "rb") as content:
        counter = token_counts.PrefixCounter(content.read())
    for text in odd_texts():
        total, fit = counter.count(text, 7)
        assert total == size(text) and size(text[:fit]) <= 7 and (fit == len(text)) == (total <= 7)


def test_budget_that_ends_in_a_punctuation_run():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    with open(file, "rb") as content:
        counter = token_counts.PrefixCounter(content.read())
    for text in ("'" + "-+" * 40, "it's '" + "=?" * 30, "we're"):
        for limit in range(1, 9):
            assert counter.count(text, limit) == (size(text), max(n for n in range(len(text) + 1) if size(text[:n]) <= limit))


def test_pieces_equal_the_library_and_decode_to_the_text(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = pieces.encode_documents(docs, file)
    assert Counter((r.doc_id, tuple(r.pieces), r.restored) for r in got.collect()) == Counter(
        (i, tuple(library.encode(t or "")), True) for i, t in texts)
    with open(file, "rb") as content:
        codec = pieces.Codec(content.read())
    for text in odd_texts():
        ids = codec.encode(text)
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text) and codec.decode(ids) == text
    decoded = pieces.decode_documents(got.unionByName(got.limit(1).selectExpr("-1L doc_id", "0L n_pieces", "null pieces", "true restored")), file)
    assert Counter(map(tuple, decoded.collect())) == Counter([(i, t or "") for i, t in texts] + [(-1, "")])
    assert pieces.encode_documents(docs.limit(0), file).isEmpty()


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as content:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, file)
    decoded = byte_bpe.decode_documents(encoded, file).collect()
    assert Counter((r.doc_id, tuple(r.tokens), bytes(r.data)) for r in decoded) == Counter(
        (i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in texts)
    assert byte_bpe.encode_documents(docs.limit(0), file).isEmpty()
    with open(file, "rb") as content:
        encoder = byte_bpe.Encoder(content.read())
    for character in map(chr, range(256)):
        text = f"a{character}1 {character}{character}b"
        assert encoder.split_latin(text) == encoder.split_any(text)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(odd_texts())] == [library.encode_ordinary(t) for t in odd_texts()]


def test_merges_that_become_possible_late_come_first():
    """With these ranks joining a and b allows a merge of an earlier rank."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"cd": 301, b"ab": 302, b"abcd": 303, b"ba": 304}

    def plain(word):
        parts = [bytes([b]) for b in word]
        while ranked := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]
    pick = random.Random(9)
    words = ["".join(pick.choice("abcd") for _ in range(pick.randrange(2, 12))).encode() for _ in range(500)]
    got = byte_bpe.MergeReplay(ranks).encode(words)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in got] == [[ranks[w]] if w in ranks else plain(w) for w in words]


def test_unigram_segmentation_has_the_best_score():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.2, "aba": -6.0, "bab": -4.0}
    segmenter = pieces.Segmenter(scores, merges=False)

    def best(text):
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores), default=0.0)
    for number in range(200):
        text = bin(number)[2:].replace("0", "a").replace("1", "b")
        found = segmenter.segment(text)
        assert "".join(found) == text and sum(scores[p] for p in found) == pytest.approx(best(text))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality_rules.quality_report(none).isEmpty() and simhash.near_duplicates(none).isEmpty()
    assert personal_data.span_report(none).isEmpty() and licences.find_licences(none).isEmpty()
    assert resampling.resample(none, F.lit(True), 0.5).isEmpty() and toxicity.fit(none.withColumn("label", F.lit(1))) is None
