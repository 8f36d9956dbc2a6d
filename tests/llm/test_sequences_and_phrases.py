"""Token packing, periodic runs and phrase mining against plain versions, through the named queries where they exist."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradewise.llm import corpus_queries, periodic_runs, phrase_mining, token_packing
from gradewise.llm.token_ids import WordEncoder

LOWER = {c: c + 32 for c in range(65, 91)}


def folder_with(spark, path, rows):
    """A data folder whose documents are ``rows`` of (doc_id, text, lang), with a further column that no query expects."""
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, ids string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def runs_by_trial(words):
    """Every period is tried at every place; of equal stretches the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7)), max_size=12))
def test_runs_equal_trial_of_all_periods(parts):
    words = [w for phrase, times in parts for w in phrase * times]
    assert periodic_runs.catch_runs(np.array(words, np.int64)) == runs_by_trial(words)


def test_runs_of_long_texts_stay_whole():
    words = np.concatenate([np.arange(1000) + 10, np.tile(np.arange(3000) + 5000, 6), np.zeros(100_000, np.int64)])
    assert periodic_runs.catch_runs(words) == [(1000, 18_000, 3000), (19_000, 100_000, 1)]


def test_collapsed_texts(spark):
    # Made-up texts: repetition at the end, in the middle, in two neighbouring texts, and none.
    texts = ["say it  again " * 4, "a b c d e f g", None, "", " \t ", "no no no no no no\nyes", "no no no", "no no no"]
    docs = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(1)
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect()]
    assert rows == [(0, [(0, 12, 3)], "say it again"), (1, [], "a b c d e f g"), (2, [], ""), (None, [], ""), (4, [], ""),
                    (5, [(0, 6, 1)], "no yes"), (6, [], "no no no"), (7, [], "no no no")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 63), st.integers(1, 500), max_size=12))
def test_plan_places_every_token_once(histogram):
    plan = token_packing.plan_packs(histogram, 64)
    filled, covered = defaultdict(list), Counter()
    for rest, rank, count, start, length, sequence, offset in plan.tolist():
        for i in range(count):
            filled[sequence + i].append((offset, length))
            covered.update((rest, rank + i, at) for at in range(start, start + length))
    assert covered == Counter({(length, i, at): 1 for length, count in histogram.items() for i in range(count) for at in range(length)})
    for pieces in filled.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total & (total - 1) == 0
    assert sum(sum(x for _, x in pieces) < 64 for pieces in filled.values()) <= 6


def test_packed_pieces_hold_every_token(spark, tmp_path):
    source = random.Random(3)
    texts = [None, "", "word", "It's 12 o'clock, Élodie — naïve café!"] + [" ".join(f"w{source.randrange(99)}" for _ in range(source.choice([3, 40, 700, 3000]))) for _ in range(40)]
    texts += [texts[-1]] * 5
    data = folder_with(spark, tmp_path, [(i, t, "en") for i, t in enumerate(texts)])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus_queries.packed_token_pieces(spark, data).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    sizes = []
    for held in sequences.values():
        assert [o for o, _ in sorted(held)] == [sum(x for _, x in sorted(held)[:i]) for i in range(len(held))]
        sizes.append(sum(x for _, x in held))
    assert all(s & (s - 1) == 0 and s <= 2048 for s in sizes) and sum(s < 2048 for s in sizes) <= 11


def plain_phrases(rows, longest, least, percent, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            own = [w for w in re.split("[\x20\x09]+", piece) if w]
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i:i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    result = []
    for lang, f in counts.items():
        known = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {q[i:i + k] for q in known for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * f[q] >= percent * f[q[i:i + k]]}
        rated = []
        for p in set(known) - inside:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(result)


def made_up_prose(seed, documents):
    source = random.Random(seed)
    common = ["New York", "by and large", "as a matter of fact", "é à", "the", "the", "a", "of"]
    text = lambda: "".join(source.choice([*common, f"w{source.randrange(9)}"]) + source.choice([" "] * 9 + ["\t", ", ", ". ", "\n", "!"]) for _ in range(source.choice([0, 5, 80, 400])))
    return [(i, text(), source.choice(["en", "fr", None, "und"])) for i in range(documents)]


def test_phrases_equal_plain_counts(spark, tmp_path):
    rows = made_up_prose(1, 90) + [(None, None, "en"), (7, "alone", "de")]
    found = corpus_queries.top_phrases(spark, folder_with(spark, tmp_path, rows))
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 3, 10, 50, 2000)


def test_longer_phrases_over_many_blocks(spark):
    rows = made_up_prose(2, 60)
    docs = spark.createDataFrame(rows, "doc_id long, words string, tongue string").repartition(7)
    found = phrase_mining.mine_phrases(docs, text_col="words", lang_col="tongue", max_words=5, min_count=4, covered_percent=70, top=30)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 5, 4, 70, 30)
    assert phrase_mining.mine_phrases(docs.limit(0), text_col="words", lang_col="tongue").count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 3_000_000_019, 3_000_000_021, 9_000_000_007
    row = spark.sql(f"SELECT {a}L AS f, array({left}L, {a}L) AS heads, array({right}L, {a}L) AS tails")
    assert row.select(phrase_mining._weakest_cut(2)["score"]).first()[0] == 10**6 * a * a // (left * right)


def test_encoder_follows_each_tokenizer_file():
    texts = ["It's  12 o'clock,\tÉlodie — naïve café!", "", " a  b\n", "ABC abc <|endoftext|> x", "don't STOP"]
    for name, by_words in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            encoder = WordEncoder(file.read())
        assert encoder._by_words == by_words
        ids, sizes = encoder.encode(pa.array(texts, pa.large_string()), 1)
        expected = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 1] for t in texts]
        assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))
