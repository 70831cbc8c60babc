"""Operators that judge each text by itself, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pesaflow.llm import benchmarks, languages, pieces, quality, repetition, urls
from pesaflow.llm.blocks import BATCH_BYTES

from .conftest import ODD_TEXTS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_counts(documents):
    texts = [*ODD_TEXTS, prose(1, 100), prose(2, 60) + "\n" + prose(2, 60), "a b\na b\n a b", "#tag $5 | <b>"]
    found = {r.doc_id: r for r in repetition.repetition_statistics(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert found[9].kept and not found[10].kept and not found[0].kept


def test_repetition_filter_keeps_all_columns(documents):
    docs = documents([*ODD_TEXTS, prose(1, 100)])
    kept = repetition.keep_unrepetitive(docs)
    assert kept.schema == docs.schema and [r.doc_id for r in kept.collect()] == [len(ODD_TEXTS)]
    assert repetition.keep_unrepetitive(docs.limit(0)).count() == 0


def test_benchmark_search_equals_plain_search(spark, documents):
    rng = random.Random(5)
    text = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(["a", "B", "c", "Dé", "7"], k=n))
    items = [(i % 4 or None, text(n)) for i, n in enumerate([1 + 8, 10, 12, 15, 0, 11])] + [(9, None)]
    texts = [*ODD_TEXTS[:6], *[text(rng.randint(0, 60)) + " zz " + text(12) for _ in range(40)]]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases: dict[tuple, set] = {}
    for name, item in items:
        known = words(item)
        for i in range(max(1, len(known) - 9) if known and name is not None else 0):
            phrases.setdefault(tuple(known[i : i + 10]), set()).add(str(name))
    found = benchmarks.find_passages(documents(texts), spark.createDataFrame(items, "item_id int, text string")).collect()
    for r in found:
        known, hit, names = words(texts[r.doc_id]), set(), set()
        for phrase, owners in phrases.items():
            for i in range(len(known) - len(phrase) + 1):
                if tuple(known[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    names |= owners
        assert r.n_words == len(known) and sorted(names) == (r["items"] or [])
        assert hit == {w for s in r.spans or [] for w in range(s.start, s.end)}


def test_benchmark_passages_are_cut(spark, documents):
    item = prose(3, 15).replace("\n", " ")
    docs = documents([f"Before it. {item} After it.", "nothing here", None])
    clean = benchmarks.remove_passages(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["Before it.  After it.", "nothing here", None]
    assert benchmarks.remove_passages(docs, spark.createDataFrame([], "item_id int, text string")).collect() == docs.collect()
    # Texts go to Python once: a second process for each task would need as much memory again.
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_large_batches_are_judged_in_parts():
    batch = pa.RecordBatch.from_pydict({"text": [prose(1, 3000)] * 600 + ["too short"]})
    docs = SimpleNamespace(columns=["text"], schema=None, mapInArrow=lambda run, schema: [(b.num_rows, b.nbytes) for b in run(iter([batch]))])
    parts = repetition.keep_unrepetitive(docs)
    assert batch.nbytes > 2 * BATCH_BYTES and max(size for _, size in parts) < 1.1 * BATCH_BYTES
    assert sum(rows for rows, _ in parts) == 600


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def test_pieces_equal_the_library(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTokenizer(model)
    rng = random.Random(1)
    parts = [*"  abcdeéß.,!?:;…<>/=\n\t▁0x①ﬁ日本(){}'\"_-*#\0", "<0x0A>", "<s>", "the", "\r\n", "://", *rng.sample(sorted(own.ids), 300)]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + [prose(4, 2000)]
    for text, ids in zip(texts, library.encode(texts, num_threads=1), strict=True):
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_encoded_texts_decode_again(documents, model):
    docs = documents([*ODD_TEXTS, prose(5, 50)])
    encoded = pieces.encode_texts(docs, model)
    assert all(r.exact for r in encoded.collect())
    decoded = {r.doc_id: r.text for r in pieces.decode_ids(encoded, model).collect()}
    assert decoded == {r.doc_id: r.text or "" for r in docs.collect()}


def test_phrase_counts_equal_greedy_parsing():
    rng = random.Random(2)
    for _ in range(200):
        sample, text = "".join(rng.choices("abc ", k=40)), "".join(rng.choices("abcd ", k=30))
        known = "".join(map(chr, languages._letters(sample)))
        rest = "".join(map(chr, languages._letters(text)))
        parser, n = languages.CrossParser((("x", sample),)), 0
        while rest:
            n += 1
            rest = rest[max([1, *(k for k in range(1, len(rest) + 1) if rest[:k] in known)]) :]
        assert parser.phrases([languages._letters(text)])[0][0] == n


def test_every_letter_counts_in_large_alphabets():
    rng = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(300)]
    samples = ["".join(rng.choices(letters, k=2000)) for _ in range(2)]
    parser = languages.CrossParser((("x", samples[0]), ("y", samples[1])))
    for _ in range(30):
        at = rng.randrange(1900)
        text = samples[1][at : at + 50] + "".join(rng.choices(letters, k=20)) + "z"
        expected = []
        for sample in samples:
            rest, n = text, 0
            while rest:
                n += 1
                rest = rest[max([1, *(k for k in range(1, len(rest) + 1) if rest[:k] in sample)]) :]
            expected.append(n)
        assert parser.phrases([languages._letters(text)])[:, 0].tolist() == expected


def test_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = languages.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_languages_of_odd_texts(documents):
    samples = (("de", "der die das und nicht ein haus"), ("en", "the and not a house with this"))
    found = languages.identify(documents([*ODD_TEXTS, "123 !", "the house"]), samples).collect()
    assert [r.lang_pred for r in found if r.doc_id in (0, 1, 2, 6, 9)] == ["und"] * 5
    assert found[-1].lang_pred == "en" and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in languages.identify(documents(["abc"]), ()).collect()} == {"und"}


def test_quality_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    found = quality.document_quality(spark, f"{data_root}/sf0.01")
    assert found.where("score < 0 or score > 1 or score is null").isEmpty()
    right = found.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.9


def test_quality_with_labels_of_one_kind(documents):
    statistics = quality.text_statistics(documents(ODD_TEXTS))
    assert quality.fit_rules(statistics.withColumn("quality", F.lit(1))).weights == ()
    assert quality.fit_rules(statistics.limit(0).withColumn("quality", F.lit(1))).intercept == 0


def test_urls(spark):
    rows = [
        ("http://Example.ORG/es/a?x#y", "example.org", "/es/a", "example.org/es/", "block"), ("https://a.example.org/en/12", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://b.org/en/1", "b.org", "/en/1", "org/", "allow"), ("x://shop.com/de/?q=://z", "shop.com", "/de/", "com/de/", "block"),
        ("x://shop.com/fr/", "shop.com", "/fr/", "com/fr/", "allow"), ("http://notexample.org#/es/", "notexample.org", "", None, None), (None, "", "", None, None), ("no address", "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, r[0], "extra") for i, r in enumerate(rows)], "page_id long, url string, host string")
    for r in urls.filter_urls(pages).collect():
        assert (r.host, r.path, r.rule) == rows[r.page_id][1:4]
        assert r.verdict == rows[r.page_id][4] if rows[r.page_id][4] else r.verdict in ("allow", "block")
    assert {r.verdict for r in urls.filter_urls(pages, rules=()).collect()} == {"allow"}


def test_learned_url_filter(spark):
    kinds = [("casino-win", "block"), ("library-news", "allow")]
    labelled = spark.createDataFrame([(f"http://{k}{i}.example/{k}/{i}", v) for i in range(60) for k, v in kinds], "url string, verdict string")
    pages = spark.createDataFrame([(i, f"http://my{k}.test/{k}") for i, (k, _) in enumerate(kinds)], "page_id long, url string")
    assert [r.verdict for r in urls.filter_urls(pages, (), labelled).orderBy("page_id").collect()] == ["block", "allow"]


def test_repeated_addresses_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(urls, "TRAINING_URLS", 120)
    rows = [(f"{k}{i}.example", f"/{k}/{i}", v) for i in range(60) for k, v in (("casino-win", "block"), ("library-news", "allow"))]
    labelled = spark.createDataFrame(rows, "host string, path string, verdict string")
    often = labelled.orderBy(F.xxhash64("host", "path")).limit(1).crossJoin(spark.range(200)).drop("id")
    pages = spark.createDataFrame([("mycasino-win.test", "/casino-win"), ("mylibrary-news.test", "/library-news")], "host string, path string")
    assert {r.host: r.judged for r in urls.train_url_filter(labelled.union(often))(pages).collect()} == {"mycasino-win.test": "block", "mylibrary-news.test": "allow"}


def test_language_samples_take_a_share_of_each_document(spark):
    texts = [letter * 50_000 for letter in "abc"] + ["d" * 100]
    ((name, sample),) = languages.labelled_samples(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    assert name == "en" and len(sample) <= languages.SAMPLE_CHARS
    assert sample.count("d") == 100 and all(sample.count(letter) > 13_000 for letter in "abc")
