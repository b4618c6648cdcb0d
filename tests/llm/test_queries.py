"""Named corpus queries against plain Python, over small made-up tables with odd rows and clashing columns."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import xxhash
from tokenizers import Tokenizer

from shopvalue.llm import queries

PASSAGE = "The slow green river turns north below the old stone bridge, then runs on to the sea."
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


@pytest.fixture(scope="module")
def documents() -> list[tuple[int, str | None]]:
    """Documents, addresses and numbers are made up for the test."""
    pick = random.Random(12)
    prose = lambda n: " ".join(pick.choice("red Green stone river #1 naïve 中文 walk $5 <b> over".split()) + str(pick.randrange(40)) for _ in range(n))
    rows = [(i, prose(pick.randrange(1, 70))) for i in range(30)]
    rows += [(30, None), (31, ""), (32, " \n "), (33, PASSAGE), (34, f"{prose(9)}\n{PASSAGE.upper()}\n\n{PASSAGE.upper()}\n x"), (35, "word " * 20_000)]
    rows += [(36, "é me@a-b.example.org 10.1.2.3, 10.1.2.300; +1 (974) 555-3436 or 4539 1488 0343 6467 4539148803436468 a@b.c@d.e")]
    long = prose(400)
    return rows + [(40, rows[3][1]), (41, long), (42, long.replace("stone", "rock", 1)), rows[5]]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "x", 1, 2) for i, t in documents], "doc_id long, text string, words string, hash long, id int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(10, PASSAGE), (9, "slow green river"), (9, PASSAGE + " Again"), (3, None), (4, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def compare(df, expected) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_quality(spark, tables, documents):
    def judge(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    got = queries.judge_quality(spark, tables)
    compare(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), [(i, *judge(t)) for i, t in documents])


def test_benchmark_leaks(spark, tables, documents):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    items = {(tuple(w[i:i + 10]), item) for item, text in (("10", PASSAGE), ("9", "slow green river"), ("9", PASSAGE + " Again"))
             for w in [words(text)] for i in range(max(1, len(w) - 9))}

    def judge(text):
        w = words(text)
        found = [(i, len(window), item) for window, item in items for i in range(len(w)) if tuple(w[i:i + len(window)]) == window]
        hit = {k for i, size, _ in found for k in range(i, i + size)}
        names = sorted({item for *_, item in found})
        return len(w), len(hit), len(names), digest(names), bool(hit)
    got = queries.find_benchmark_leaks(spark, tables)
    compare(got.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"), [(i, *judge(t)) for i, t in documents])


def test_near_duplicates(spark, tables, documents):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [(i, fingerprint(t)) for i, t in documents]
    group = {p: min(i for i, q in prints if q == p) for _, p in prints}
    for _ in prints:
        group = {p: min(group[q] for q in group if (p ^ q).bit_count() <= 3) for p in group}
    compare(queries.group_near_duplicates(spark, tables).select("doc_id", "fingerprint", "component_id"), [(i, f"{p:016x}", group[p]) for i, p in prints])


def test_personal_data(spark, tables, documents):
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}

    def judge(text):
        found = [(m.start(), n, m.end(), kind) for n, (kind, (pattern, valid)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if valid(m)]
        return *(sum(f[3] == kind for f in found) for kind in kinds), digest(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
    got = queries.find_personal_data(spark, tables)
    compare(got.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"), [(i, *judge(t)) for i, t in documents])


def test_token_counts(spark, tables, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    def count(text):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        return len((text or "").encode()), tokens, tokens > 512
    got = queries.count_document_tokens(spark, tables)
    compare(got.select("doc_id", "n_bytes", "n_tokens", "over_limit"), [(i, *count(t)) for i, t in documents])


def test_page_urls(spark, tmp_path):
    urls = [None, "", "no host", "http://A.example.ORG/en/1?x", "http://example.org/es/", "http://example.org", "https://b.com/fr/a#b", "http://b.com/de/a",
            "ftp://xorg/", "http://net.org/?a/b", "http://example.org/en/2", "http://b.com/" + "x/" * 3000] + [f"http://b.com/fr/{i}" for i in range(30)] * 2
    spark.createDataFrame([(i, u, "a", "b") for i, u in enumerate(urls)], "page_id long, url string, host string, template string").write.parquet(f"{tmp_path}/pages.parquet")

    def judge(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [(len(rule), rule, verdict) for verdict, rule in RULES for name, _, start in [rule.partition("/")]
                if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
        return host, path, *(max(fits)[1:] if fits else (None, None))
    for row in queries.judge_page_urls(spark, str(tmp_path)).collect():
        host, path, rule, verdict = judge(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ([verdict] if verdict else ["allow", "block"])
