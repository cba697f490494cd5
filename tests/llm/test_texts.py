"""Exact duplicates, periodic runs and collocations against plain-Python versions."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from episodic.llm import collocations as phrases
from episodic.llm import near_dedup, secret_scan
from episodic.llm.collocations import collocations
from episodic.llm.exact_dedup import FuseFilter, duplicate_groups, exact_duplicates, known_texts, take_snapshot, text_digests
from episodic.llm.packing import TOKENIZER, WordEncoder
from episodic.llm.periodic_runs import periodic_runs, runs_of_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, None) for i, t in enumerate(texts)], DOCS)


# ---------------------------------------------------------------- exact duplicates

@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 5000])
def test_filter_holds_all_its_keys_and_few_others(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64))
    made = FuseFilter.build(keys)
    assert made.holds(keys).all()
    assert made.holds(np.random.default_rng(9).integers(0, 1 << 63, 20_000).astype(np.uint64)).mean() < 0.01


TEXTS = ["a b", "ab", " a\tb ", "a b", None, "", " \n", "ab ", "AB", "x" * 300_000, "x" * 300_000 + " ", "é", "é", "a\x0bb\x0cc", "abc"]


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_exact_duplicates_equal_brute_force(spark, batches):
    docs = documents(spark, TEXTS)
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    want = set()
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = max(group, key=lambda j: (len(TEXTS[j] or ""), -j))
        want.add((i, keep, len(group), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert {tuple(r) for r in exact_duplicates(docs.repartition(3), batches).collect()} == want


def test_exact_duplicates_of_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a", None, None, None)] * 3 + [(None, "a", None, None, None), (None, "b", None, None, None)]
    got = exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (1, 4, False), (1, 4, False), (1, 4, False), (1, 4, True)]
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_snapshot_finds_the_texts_it_holds(spark):
    old = duplicate_groups([text_digests(documents(spark, [f"text {i}" for i in range(300)]))])
    new = duplicate_groups([text_digests(documents(spark, [f"text {i}" for i in range(250, 600)]))])
    assert known_texts(new, take_snapshot(old, keys_per_filter=64)).count() == 50


# ---------------------------------------------------------------- periodic runs

def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= 2 * q:
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(45))]
        assert [tuple(r) for r in runs_of_words(np.array(words, np.int64)).tolist()] == brute_runs(words)


def test_runs_of_documents_and_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "na " * 5000, "a b c " * 4 + "a b"]
    for _ in range(60):
        unit = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12))]
        texts.append(rng.choice([" ", "\n"]).join([rng.choice("abxyzé") for _ in range(20)] + unit * rng.randrange(1, 5) + [rng.choice("abc") for _ in range(30)]))
    rows = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(0, 5000, 1)] if i == 4 else [r for r in brute_runs(words) if r[1] >= 12]
        assert [tuple(r) for r in rows[i].runs] == want
        gone = {k for a, n, q in want for k in range(a + q, a + n)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs(documents(spark, [])).count() == 0


# ---------------------------------------------------------------- collocations

def brute_collocations(rows, least, longest, within, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                f.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang in n:
        found = []
        frequent = {p[1:]: c for p, c in f.items() if p[0] == lang and len(p) > 2 and c >= least}
        for p, a in frequent.items():
            longer = [c for q, c in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * c >= within * a for c in longer):
                continue
            cuts = [(2_000_000 * a // (f[lang, *p[:k]] + f[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), f[lang, *p[:k]], f[lang, *p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return out


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(None, None), ("en", ""), ("de", " .,; \n"), (None, "New  York\tCity " * 9)]
    for _ in range(400):
        words = [rng.choice(["New York City", "new york", "the", "of", "a", "é", "Straße", "x1", "in spite of", "zebra"]) for _ in range(30)]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n"]) for w in words)))
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, (lang, t) in enumerate(rows)], DOCS).repartition(3)
    for least, top in ((5, 2000), (30, 20)):
        got = [tuple(r) for r in collocations(docs, least=least, top=top).collect()]
        want = brute_collocations(rows, least, 4, 80, top)
        assert len(want) > 30 and sorted(got) == sorted(want)


def test_collocations_of_no_rows(spark):
    assert collocations(documents(spark, [])).count() == 0
    assert collocations(documents(spark, [None, "", "one two"])).count() == 0


def test_phrases_take_memory_by_the_part_at_hand_not_by_the_text(monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_AT_HAND", 1 << 16)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 50_000, 30_000)) for _ in range(40)]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    every = np.full(1 << (phrases.MARK_BITS - 3), 255, np.uint8)
    for parts, times in ((phrases.count_prints(iter([batch]), [1, 2], []), "n"), (phrases.read_phrases(iter([batch]), 2, [every, every]), "f")):
        held, most, n = pa.total_allocated_bytes(), 0, 0
        tracemalloc.start()
        for part in parts:
            most = max(most, pa.total_allocated_bytes() - held)
            named = part.filter(pc.is_valid(part["phrase"])) if times == "f" else part
            n += pc.sum(named[times]).as_py() or 0
            assert part.num_rows <= 1 << 16
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n == len(texts) * (30_000 + 29_999)
        assert peak < 150e6 and most < 60e6


# ---------------------------------------------------------------- token ids

def test_ids_equal_the_tokenizers_for_every_letter_before_a_mark():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    plain, encode = Tokenizer.from_file(file), WordEncoder(file)
    letters = [c for c in map(chr, range(33, 0x3000)) if c.isprintable()]
    texts = ["", "  ", "a\x1fb \x1f c", "<s> it's O'Neill\u00a0x", "e\u0301. \u0301", *(f"{c}. x{c}!? {c}'s" for c in letters)]
    ids, sizes = encode(pa.array([*texts, None]))
    want = [x.ids for x in plain.encode_batch([*texts, ""], add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_signature_of_a_long_set_equals_that_of_the_whole(monkeypatch):
    sets = [near_dedup.mixed(np.arange(n, dtype=np.uint64)) for n in (3, 0, 700, 5)]
    whole = near_dedup.band_keys(sets)
    monkeypatch.setattr(near_dedup, "AT_ONCE", 64)
    assert (near_dedup.band_keys(sets) == whole).all()


# ---------------------------------------------------------------- secrets

def test_secret_models_tell_unseen_keys_from_unseen_identifiers(spark):
    rng = random.Random(11)
    names = ["customer", "account", "number", "total", "report", "index", "Widget", "Parser", "Handler", "get", "set", "MAX", "SIZE"]
    name = lambda: rng.choice(["_", "", "-"]).join(rng.choice(names) for _ in range(6))
    ratios = secret_scan.train_models(documents(spark, [" ".join(name() for _ in range(20)) for _ in range(200)]))
    # made-up credentials
    keys = ["".join(rng.choice(letters) for _ in range(32)) for letters in secret_scan.KEY_LETTERS for _ in range(50)]
    rows = secret_scan.find_secrets(documents(spark, keys + [name() for _ in range(100)]), ratios).collect()
    assert {r["doc_id"] for r in rows if r["secrets"]} == set(range(100))


def test_secrets_of_a_text_with_thousands_of_matches(spark):
    rng = random.Random(12)
    keys = ["".join(rng.choice(secret_scan.ALPHABET[:62]) for _ in range(40)) for _ in range(3)]  # made-up credentials
    hexes = " ".join(f"é {rng.getrandbits(64):016x}" for _ in range(3000))
    text = f"{hexes} {keys[0]} \x01{keys[1]} {keys[2]}-0123456789abcdef {hexes}"
    plain = "the quick brown fox jumps over the lazy dog"
    ratios = secret_scan.train_models(documents(spark, [f"{plain} {plain.title()} {plain.upper()} {i}" for i in range(300)]))
    spans = secret_scan.find_secrets(documents(spark, [text]), ratios).first()["secrets"]
    want = [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]{16,}", text)]
    want += [("random", text.index(k), text.index(k) + 40) for k in keys[:2]]  # the third one touches a hex value
    assert [tuple(s) for s in spans] == sorted(want, key=lambda s: s[1])
