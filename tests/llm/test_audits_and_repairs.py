"""Source audit, language identification and conversation repair against plain versions of their rules."""

import hashlib
import os
import random
import re

import duckdb
import pandas as pd
import pytest
from oracle import compare
from pyspark.sql import functions as F

from riskweave.llm import conversation_repair, language_id, source_divergence

TURNS = "conv_id long, turn long, role string, text string, position string, step long"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_source_divergence_equals_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    assert not compare(source_divergence.source_divergence_report(spark, path), con, source_divergence.SOURCE_DIVERGENCE_SQL)


def test_sources_without_terms_and_long_texts(spark):
    rows = [("a", "x", "One two ONE"), ("a", "x", None), ("a", None, "zwei"), ("b", "x", "12 !"), ("b", "y", ""), (None, "x", "word " * 400_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1)).withColumn("share", F.lit("own"))
    found = {tuple(r)[:4]: (r["value"], r["rank"]) for r in source_divergence.source_divergence(docs, least_documents=1).collect()}
    assert found["b", "x", "pair", "y"] == (0, 1)
    assert ("", "x", "pair", "") not in found
    # x has 'one' twice and 'two' once among three terms, the other source has 'zwei' once.
    share = lambda count, total: 1 + 10**9 * (count + 2) // (total + 6)
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    assert found["a", "x", "pair", ""] == found["a", "", "pair", "x"] == (sum(gap(share(c, 3), share(d, 1)) for c, d in [(2, 0), (1, 0), (0, 1)]), 1)
    assert found["a", "x", "term", "one"] == (gap(share(2, 3), share(2, 4)), 1)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_whatever_can_rank_high():
    pick = random.Random(4)
    for size in (0, 3, 200):
        rows = pd.DataFrame([(pick.randrange(9), pick.randrange(9), f"t{i:03}") for i in range(size)], columns=["count", "lang_count", "term"])
        better = [((rows["count"] >= c) & (rows["lang_count"] <= n) & (rows["term"] < t)).sum() for c, n, t in rows.itertuples(index=False)]
        assert set(source_divergence.skyband(rows, 3)["term"]) == set(rows["term"][[b < 3 for b in better]])


def test_languages_of_held_out_documents(spark, sf001):
    held_out = language_id.language_report(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = held_out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 200 and right >= 0.98 * n


def test_language_of_odd_texts(spark):
    english, german = "the cat and the dog went on their way. ", "der Hund und die Katze gehen ihren Weg. "
    rows = [(i, text * (1 + i % 3), lang, "own") for i in range(0, 120, 2) for i, text, lang in [(i, english, "en"), (i + 1, german, "de")]]
    docs = spark.createDataFrame([*rows, (None, english, None, None), (None, None, "de", None)], "doc_id long, text string, lang string, lead string")
    models = language_id.learn_languages(docs)
    asked = [(1, "The dog"), (2, "DIE KATZE"), (3, None), (4, ""), (5, "12 — !? 😀"), (None, "und der Weg"), (7, "漢字"), (8, english * 60_000), (8, "dog")]
    found = language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), models).collect()
    assert [(r["doc_id"], r["lang_pred"]) for r in found if r["doc_id"] != 7] == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "de"), (8, "en"), (8, "en")]
    assert all(0 <= r["score"] <= 1 for r in found) and found[2]["score"] == 0
    assert {r[0] for r in language_id.identify(docs, models, least_score=1.1).select("lang_pred").collect()} == {"und"}
    untaught = language_id.learn_languages(docs.limit(0))
    assert {tuple(r) for r in language_id.identify(docs, untaught).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language_id.identify(docs.limit(0), models).count() == 0


def every_repair(initials, gone, unfinished, most):
    """All edits that cost no more than this and end in a sound conversation, as (cost, letters, roles)."""
    found = []

    def go(i, roles, cost, letters):
        if cost > most:
            return
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in roles)):
            found.append((cost, letters, roles))
        for role in ("user", "assistant"):
            go(i, [*roles, (role, None)], cost + 3, letters + "I")
        if i < len(initials):
            go(i + 1, roles, cost + 4, letters + "D")
            if not gone[i]:
                own = 3 * unfinished[i]
                go(i + 1, [*roles, (initials[i], i)], cost + own, letters + "K")
                for role in ("user", "assistant"):
                    go(i + 1, [*roles, (role, i)], cost + own + 3, letters + "R")

    go(0, [], 0, "")
    return found


@pytest.mark.parametrize("stretch", [1, 3, 64])
def test_first_of_the_cheapest_repairs_is_found(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    pick = random.Random(stretch)
    for _ in range(60):
        n = pick.randrange(6)
        initials, gone = "".join(pick.choice("uuaas ") for _ in range(n)), bytes(pick.random() < 0.2 for _ in range(n))
        unfinished = bytes(not g and pick.random() < 0.3 for g in gone)
        cost, letters = conversation_repair.Repair(initials, gone, unfinished).cheapest()
        assert (cost, letters) == min(every_repair(initials, gone, unfinished, cost))[:2]


def test_long_conversations_are_searched_in_proportion_to_their_length():
    pick = random.Random(5)
    initials = "".join("ua"[i % 2] if pick.random() < 0.9 else pick.choice("uas") for i in range(50_000))
    cost, letters = conversation_repair.Repair(initials, bytes(50_000), bytes(50_000)).cheapest()
    assert cost > 0 and len(letters.replace("I", "")) == 50_000


def test_repair_summary(spark):
    # Made-up turns: a blank one, repeats, one without a full stop, null fields, equal turn numbers.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "So"), (1, 5, "assistant", " \t\n"),
        (2, None, None, "Who?"), (2, 7, "assistant", None), (None, 1, "system", "Be kind. "), (None, 2, "user", "Ok."), (None, 3, "assistant", "Ok."),
    ]
    turns = spark.createDataFrame([(*r, "own", None) for r in rows], TURNS)
    listed = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_summary(turns, listed).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 1, 1, 12, "KKDDD", sha("user:Hi.\nassistant:Yes!")),
        2: (0, 1, 0, 0, 1, 8, "DD", sha("")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind. \nuser:Ok.\nassistant:Ok.")),
    }
    assert conversation_repair.repair_summary(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 3, "user", "One."), (1, 5, "user", "Two."), (1, 6, "user", "Three.")], "conv_id long, turn long, role string, text string")
    found = conversation_repair.repair_conversations(turns).filter("role is not null").orderBy("step").select("edit", "role", "text").collect()
    assert list(map(tuple, found)) == [("K", "user", "One."), ("I", "assistant", ""), ("K", "user", "Two."), ("R", "assistant", "Three.")]


def test_filtering_stages_keep_columns_with_clashing_names(spark):
    from riskweave.llm import exact_dedup, simhash

    rows = [(1, "one two three.", 7, "a"), (2, "one two  three.", 8, "b"), (None, "something else entirely", 9, "c"), (None, None, 9, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key long, row_file string")
    for stage in (exact_dedup.keep_one_per_text, simhash.keep_one_per_component):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and sorted(r["row_file"] for r in kept.collect()) == (["b", "c", "d"] if stage is exact_dedup.keep_one_per_text else ["a", "c", "d"])
