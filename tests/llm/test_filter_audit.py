"""The audit of filters against applying every order to every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pesaflow.llm.filter_audit import TextTrie, audited_filters
from tests.llm.conftest import ODD_TEXTS, prose


def test_trie_finds_equal_texts():
    rng = random.Random(5)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(3000)] + [b"a" * n for n in (1000, 999, 1001, 1000)]
    trie = TextTrie()
    numbers = rng.sample(range(10_000), len(texts))
    ends = [trie.insert(t, n) for t, n in zip(texts, numbers, strict=True)]
    least = {}
    for t, n in zip(texts, numbers, strict=True):
        least[t] = min(n, least.get(t, n))
    assert [trie.least[e] for e in ends] == [least[t] for t in texts]
    assert len(set(ends)) == len(least)


def failures(rows: list[tuple]) -> dict:
    """The letters of the filters that each row fails, by plain rules."""
    out = {}
    for at, (number, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        copy = number is not None and any(n is not None and n < number and (t or "") == text for n, t, _ in rows)
        out[at] = fails + "E" * copy
    return out


def test_all_orders_of_filters(spark, scratch):
    texts = [*ODD_TEXTS, prose(1, 150), prose(2, 150, 60), prose(3, 120, 4000), prose(4, 130, 4000).upper(), prose(3, 120, 4000) + " #", prose(3, 120, 4000) + "x", "Ä" * 40 + "ABCDE"]
    rng = random.Random(7)
    # Most rows are copies of one text, and ids come in no order.
    rows = [(n, texts[11] if n % 3 else rng.choice(texts), rng.choice([None, "", "en", "xx"])) for n in rng.sample(range(1000), 300)]
    rows += [(None, texts[11], "en"), (None, "one", None), rows[0]]
    labels = [(n, n % 2 if n % 5 else None, int(n % 7 == 0)) for n in range(0, 1000, 2)]
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, fails string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    fails, known = failures(rows), {n: (q, t) for n, q, t in labels}
    removed_ever, expected = Counter(), {}
    for part in {r[2] or "" for r in rows}:
        members = [(fails[i], *known.get(r[0], (None, None))) for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                left = [m for m in members if not set(m[0]) & set(order[: step - 1])]
                gone = [m for m in left if letter in m[0]]
                removed_ever[part, letter] += len(gone)
                failing = sum(letter in m[0] for m in members)
                expected[part, "".join(order), step] = (len(left) - len(gone), len(gone), failing - len(gone), sum(m[0] == letter for m in members), sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audited_filters(spark, scratch).collect()}
    assert got == {key: (*value, removed_ever[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert audited_filters(spark, scratch).collect() == []
