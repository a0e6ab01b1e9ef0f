"""Each operator against a plain version of the same rule, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskweave.llm import byte_bpe, decontamination, exact_dedup, simhash, substring_dedup, suffix_dedup, token_store, toxicity

SCHEMA = "doc_id long, text string, part int, fingerprint string, kept boolean"


def _rows():
    """Made-up texts: copies, near copies, shared passages, ties, nulls, blanks, odd characters and a long one."""
    pick = random.Random(3)
    words = ["wave", "stone", "Märchen", "river", "of", "the", "and", "light.", "l'eau", "don't", "漢字", "😀", "12", "a"]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, copied = say(60), say(40)
    texts = [say(n) for n in (1, 2, 3, 9, 10, 11, 34, 35, 36, 80)]
    texts += [copied, copied, copied.replace(" ", "\n "), copied + " end", f"{say(20)} {passage} {say(9)}", f"{passage} {say(30)}"]
    texts += [None, "", " \t\n", "x" * 200, "x" * 120, "of of " * 90, say(4000), "  \x1c", f"{say(5)}  {copied[:70]}"]
    return [(i * 3, text, 7, "own", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _got(df):
    return sorted(map(tuple, df.collect()))


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text, *_ in _rows():
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    want = [(i, min(g)[1], len(g), i == min(g)[1], _sha(k.encode())) for k, g in groups.items() for _, i in g]
    assert _got(exact_dedup.exact_duplicates(docs)) == sorted(want)
    # With four-bit fingerprints different texts collide, and only their bytes tell them apart.
    assert _got(exact_dedup.exact_duplicates(docs, fingerprint_bits=4)) == sorted(want)


def test_longest_copy_without_an_id_stands_for_no_other(spark):
    rows = [(None, "one   two"), (4, "one two"), (3, "one two"), (None, "three")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.collect()), key=repr) == [(3, 3, 3, True), (4, 3, 3, False), (None, 3, 3, False), (None, None, 1, True)]


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_near_duplicates(docs, distance):
    codes = {}
    for i, text, *_ in _rows():
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= distance:
                    component[a] = component[b] = min(component[a], component[b])
    assert _got(simhash.near_duplicates(docs, max_distance=distance)) == [(i, f"{codes[i]:016x}", component[i]) for i in sorted(codes)]


def test_chain_of_close_codes_is_one_component(spark):
    codes = [(1 << n) - 1 for n in range(0, 60, 2)]
    links = simhash.close_codes(spark.createDataFrame([(c,) for c in codes], "code long"))
    found = simhash.connected_components(links).collect()
    assert {r["node"] for r in found} == set(codes) and {r["root"] for r in found} == {0}


def test_repeated_runs(docs):
    words = {i: [w for w in re.split(r"[\x20\x09-\x0d]+", t or "") if w] for i, t, *_ in _rows()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = []
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sum(n for _, _, n, _ in want) > 0
    assert _got(substring_dedup.remove_repeated_runs(docs)) == sorted(want)


def test_earlier_text(docs):
    first, want = {}, []
    for i, text, *_ in _rows():
        data = (text or "").encode()
        gone = {k + j for k in range(len(data) - 49) if first.get(data[k : k + 50], i) < i for j in range(50)}
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
        spans = sum(k in gone and k - 1 not in gone for k in range(len(data)))
        want.append((i, len(data), len(gone), spans, bytes(c for k, c in enumerate(data) if k not in gone)))
    assert sum(n for _, _, n, _, _ in want) > 0
    got = [(*r[:4], bytes(r[4])) for r in suffix_dedup.remove_earlier_text(docs).collect()]
    assert sorted(got) == want


def test_contamination(spark, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    long_text = _rows()[22][1].split()
    items = [(1, " ".join(long_text[50:75])), (20, "STONE river"), (3, None), (4, ""), (None, "light the wave"), (5, "not there at all")]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows[tuple(w[k : k + 10])].add(item)
    want = []
    for i, text, *_ in _rows():
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        want.append((i, len(w), len(hit), sorted(str(f) for f in found if f is not None), bool(hit)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert any(r[4] for r in want)
    assert _got(decontamination.contamination(docs, tests)) == want
    before = decontamination.MOST_ITEM_CHARS
    decontamination.MOST_ITEM_CHARS = 10  # one item at a time
    assert _got(decontamination.contamination(docs, tests)) == want
    decontamination.MOST_ITEM_CHARS = before
    near = decontamination.proximity_matches(decontamination.build_index(docs), "stone river", 2)
    assert {r["doc_id"] for r in near.collect()} >= {i for i, t, *_ in _rows() if "stone river" in (t or "")}


def test_token_store(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, begin, want = Tokenizer.from_file(path), 0, []
    for i, text, *_ in _rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, begin, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        begin += len(ids)
    store = token_store.write_token_store(docs, path, end_id=2)
    assert sorted((*r[:3], bytes(r[3])) for r in token_store.stored_documents(store).collect()) == want
    for block in store.collect():
        ids = token_store.unpack(block["levels"], block["continued"]).tolist()
        assert ids == [token_store.token_at(block["levels"], block["continued"], block["ranks"], k) for k in range(len(ids))]


def test_rank_table_is_short_in_plans(spark, capsys):
    ranks = {bytes([i]): i for i in range(256)}
    for pair in itertools.product(b"abcdefghijklmnopqrstuvwxyz", repeat=2):
        ranks[bytes(pair)] = len(ranks)
    ranks[b"!!"] = len(ranks)
    words = spark.createDataFrame([([ranks[bytes([b])] for b in b"abc\0\0!!"],)], "pieces array<int>")
    merged = words.select(byte_bpe.RankTable(ranks).fold(F.col("pieces")).alias("merged"))
    assert merged.first()[0] == [ranks[b"ab"], ranks[b"c"], 0, 0, ranks[b"!!"]]
    merged.explain()
    assert len(capsys.readouterr().out) < 25_000


def test_byte_bpe(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    want = []
    for i, text, *_ in _rows():
        ids = library.encode_ordinary(text or "")
        want.append((i, struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()))
    for sent in (byte_bpe.MOST_SENT_WORDS, 0):
        assert sorted((r[0], bytes(r[1]), bytes(r[2])) for r in byte_bpe.encode(docs, path, most_sent=sent).collect()) == want


def test_looking_up_words_does_not_copy_the_vocabulary(spark):
    words = spark.range(200_000).select(F.encode(F.concat(F.lit(" w"), F.col("id")), "utf-8").alias("word"), F.unhex(F.lit("07000000")).alias("ids"))
    words = words.union(spark.createDataFrame([(b"few", struct.pack("<2I", 5, 70_000)), (b" words", struct.pack("<I", 9))], words.schema))
    rows = byte_bpe.packed_words(words)
    data, offsets = np.frombuffer(b"few wordsfew", np.uint8), np.array([0, 9, 9, 12])
    byte_bpe.Vocabulary(rows).encode(data, offsets)  # tables of characters are made once
    tracemalloc.start()
    ids, before = byte_bpe.Vocabulary(rows).encode(data, offsets)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (ids.tolist(), before.tolist()) == ([5, 70_000, 9, 5, 70_000], [0, 3, 3, 5])
    assert most < sum(len(row["hashes"]) for row in rows) / 4


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(5)
    calm = [f"{a}{b}" for a in ("mor", "lin", "tas", "ve", "gol") for b in ("an", "eth", "ilo", "ur", "ash")]

    def text(toxic):
        words = [pick.choice(calm) for _ in range(60)]
        if toxic:
            words[10] = words[40] = "grobnik" + pick.choice(["", "a", "ov"])  # an invented insult in several forms
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.train_chain(docs.filter("doc_id < 300").select("doc_id", "text"), docs.select("doc_id", "toxic"), ["toxic"])
    scored = toxicity.score_chain(docs.select("doc_id", "text"), chain).collect()
    assert [r["doc_id"] for r in scored if r["doc_id"] >= 300 and r["is_toxic"]] == list(range(300, 400, 4))


def test_empty_tables_and_null_ids(spark):
    path = os.environ["TOKENIZER_DIR"]
    jobs = [
        exact_dedup.exact_duplicates, simhash.near_duplicates, substring_dedup.remove_repeated_runs, suffix_dedup.remove_earlier_text,
        lambda d: decontamination.contamination(d, spark.createDataFrame([], "item_id long, text string")),
        lambda d: token_store.stored_documents(token_store.write_token_store(d, os.path.join(path, "word_bpe_49k.json"), 2)),
        lambda d: byte_bpe.encode(d, os.path.join(path, "byte_bpe_multi_50k.tiktoken")),
        lambda d: toxicity.score_chain(d, toxicity.train_chain(d, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])),
    ]
    twice = [(None, "one two"), (None, None), (1, "one two"), (1, "one two")]
    for job in jobs:
        assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
        assert job(spark.createDataFrame(twice, "doc_id long, text string")).count() == 4


@pytest.mark.parametrize("from_files", [False, True])
def test_filters_judge_rows_with_null_and_repeated_ids(spark, tmp_path, from_files):
    pick = random.Random(8)
    calm = lambda: " ".join(pick.choice("moran lineth tasilo veur golash linan tasan veeth".split()) for _ in range(40))
    rude = lambda: f"{calm()} grobnik {calm()} grobnik"  # an invented insult
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        if from_files:
            path = f"{tmp_path}/docs-{stage.__name__}.parquet"
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == ["doc_id", "text"]
        return sorted(map(tuple, found.collect()), key=repr)

    labelled = [(i, rude() if i % 4 == 0 else calm()) for i in range(200)]
    clean = [(None, calm()), (900, calm())]
    assert left(toxicity.drop_toxic, [*labelled, *clean, (None, rude()), (900, rude())]) == sorted([r for r in labelled if r[0] % 4] + clean, key=repr)
    copies = [(None, "a b  c    d"), (None, "a b c d"), (5, "a b c d"), (2, "a b c  d"), (2, "a b c  d"), (3, "a b c  d"), (2, "something else"), (None, "alone here")]
    assert left(exact_dedup.keep_one_per_text, copies) == [(2, "a b c  d"), (2, "something else"), (None, "alone here")]
    assert left(simhash.keep_one_per_component, copies) == [(2, "a b c  d"), (2, "something else"), (None, "alone here")]
    leaked = [(None, "so one two three"), (None, "fine"), (1, "one two three"), (1, "fine too")]
    assert left(decontamination.drop_contaminated, leaked) == [(1, "fine too"), (None, "fine")]


def test_crc_of_stored_ids_is_plain(docs):
    """The report's checksum is the usual CRC-32 of the stored bytes."""
    assert docs.selectExpr("crc32(cast('abc' as binary)) c").first()["c"] == zlib.crc32(b"abc")
