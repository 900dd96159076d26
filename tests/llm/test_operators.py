"""Corpus operators against brute force on small made-up texts with odd rows."""

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from langmood.llm import chat_format, decontamination, expressions, lm_scoring, packing, pii, quality, repeats, substring_dedup, token_files, url_rules
from langmood.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, source string, row string, salt int, `key` int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Invented texts: copies, near copies, shared passages, repeats, empty and long ones."""
    rnd = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "Ta", "é", "zu") for b in ("ne", "ri", "so", "DU", "p.")]
    words = lambda n: [rnd.choice(vocabulary) + str(rnd.randrange(40)) for _ in range(n)]
    passage = words(30)
    texts = [None, "", " \n\t ", "one", "one two three", "ONE  two\nthree"]
    for _ in range(12):
        base = words(rnd.randrange(25, 90))
        near = list(base)
        near[3] = "changed"
        texts += [" ".join(base), " ".join(base), "\n".join(near), " ".join(words(20) + passage + words(5))]
    return [*texts, "again and " * 60, " ".join(words(40_000)), "\n".join(["same line here"] * 30)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 101, text, None if i % 7 == 0 else f"host{i % 3}", "x", 1, 2) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+", disk.getAllBlocks().mkString(" ")))
    before = shuffles()
    counts = expressions.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    ends = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not shuffles() - before
    assert counts.count() == 7


def test_repeated_passages_go_from_later_documents(docs, texts, no_docs):
    first, words = {}, {i: WORD.findall(t) for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(k, k + 13)}
        want[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want and sum(removed for _, removed, _ in got.values()) > 500
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_token_files_and_packing_round_trip(docs, texts, no_docs, workdir):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    manifest = token_files.write_token_files(docs, f"{workdir}/ids", path, end_id=0, sequence_length=64)
    at, want = 0, {}
    for i in sorted(ids):
        own = b"".join(x.to_bytes(4, "little") for x in [*ids[i], 0])
        want[i] = (at, len(own) // 4, zlib.crc32(own))
        at += len(own) // 4
    assert {r.doc_id: tuple(r)[1:] for r in token_files.document_digests(manifest).collect()} == want
    opened = token_files.TokenFile(manifest.orderBy("part").first()["file"])
    sequence, mask = opened.sequence(0)
    assert len(sequence) == 64 and mask.all() and sequence.tolist() == next(opened.tokens(0, 64)).tolist()
    assert token_files.document_digests(token_files.write_token_files(no_docs, f"{workdir}/none", path)).count() == 0

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, end_id=2, capacity=256, with_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, own in ids.items():
        ordered = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in ordered for x in r.ids] == [*own, 2]
        assert {r.doc_tokens for r in ordered} == {len(own) + 1}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack(no_docs, path).count() == 0


def test_pipeline_ends_in_token_ids(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "unused").collect():
        pieces[r.doc_id].append(r)
    for i, text in texts.items():
        assert [x for r in sorted(pieces[i], key=lambda r: r.start) for x in r.ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_personal_data(spark, no_docs):
    # invented addresses and numbers; the card and account numbers only pass their checksums
    rows = [
        ("mail a.b@c.de+x@y.org, not a@b", "email:5:13,email:13:21"),
        ("é😀 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8", "ip:3:13,ip:25:32,ip:33:40"),
        ("4111 1111 1111 1111 and 4111 1111 1111 1112", "card:0:19"),
        ("call +1 (555) 010-9999 or +12", "phone:5:22"),
        ("DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00", "iban:0:27"),
        ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "iban:0:29"),
        ("AT61 1904 3002 3457 3201 DE89 3704 0044 0532 0130 00 BIC", "iban:0:24,iban:25:52"),
        ("ssn 123-45-6789, lot 123-45-6789", "ssn:4:15"),
        ("a" * 300_000 + "." * 1000 + " 1" * 50_000, ""),
        (None, ""),
    ]
    docs = spark.createDataFrame([(i, text, 1) for i, (text, _) in enumerate(rows)], "doc_id long, text string, found int")
    got = {r.doc_id: r.spans for r in pii.pii_spans(docs.select("doc_id", "text")).collect()}
    assert [got[i] for i in range(len(rows))] == [spans for _, spans in rows]
    masked = {r.doc_id: r.text for r in pii.mask_pii(docs).collect()}
    assert masked[3] == "call <phone> or +12" and masked[9] is None and masked[0] == "mail <email><email>, not a@b"
    assert pii.pii_spans(no_docs).count() == 0


def test_quality_measures_and_hosts(spark, docs, texts, no_docs):
    got = {r["row"].doc_id: r for r in quality.judge(docs, ["doc_id"]).collect()}
    for i, text in texts.items():
        words, seen = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 7):
            seen[tuple(words[k : k + 8])].append(k)
        covered = {j for at in seen.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        m = got[i].measures
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    clean = " ".join(f"w{k}" for k in range(30))
    hosts = spark.createDataFrame([(k, clean + " #" * 9 * (k % 100 == 0 or k >= 1000), "bad" if k >= 1000 else "good") for k in range(1600)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good(hosts).collect()}
    assert set(range(1000)) - kept <= set(range(0, 1000, 100)) and max(kept) < 1000
    one_clean = hosts.where("source = 'bad'").union(spark.createDataFrame([(2000, clean, "bad")], hosts.schema))
    assert [r.doc_id for r in quality.keep_good(one_clean).collect()] == [2000]
    short = [(k, "two words", "short") for k in range(1000)] + [(1000, clean + " #" * 9, "short"), (1001, clean, "short")]
    short += [(2000 + k, clean, "good") for k in range(3000)] + [(9000, clean + " #" * 9, "good")]
    judged = {r["row"].doc_id: r for r in quality.judge(spark.createDataFrame(short, "doc_id long, text string, source string"), ["doc_id"]).collect()}
    assert judged[0].host_rate > 0.9 and judged[2000].host_rate < 0.01
    assert [judged[k].kept for k in (1000, 1001, 2000, 9000)] == [False, True, True, True]
    assert quality.keep_good(no_docs).columns == no_docs.columns and quality.keep_good(no_docs).count() == 0


def test_benchmark_leaks(spark, no_docs):
    word = lambda k: f"word{k}"
    item = [word(k) for k in range(40)]
    other = [word(k) for k in range(100, 400)]
    near = [*item[:20], "changed", *item[21:]]
    texts = [other + item + other, [w.upper() for w in item], other[:50] + near, other, item[:15] + other, None]
    docs = spark.createDataFrame([(i, " ".join(t) if t else None) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "\n".join(item)), (8, None), (9, "one two"), (10, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.start_word, r.similarity) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert found == [(0, 7, 300, 1.0), (1, 7, 0, 1.0), (2, 7, 50, pytest.approx(31 / 41))]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    short = spark.createDataFrame([(1, "word150 word151"), (2, " ".join(other[:5]))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, short).collect()} == {(i, k) for i in (0, 3, 4) for k in (1, 2)} | {(2, 2)}
    assert [r.doc_id for r in decontamination.drop_leaks(docs, short.where("item_id = 1")).orderBy("doc_id").collect()] == list(range(6))
    assert [r.doc_id for r in decontamination.drop_leaks(docs, short).orderBy("doc_id").collect()] == [1, 5]
    template = [*item[:36], "other", "words", "end", "here"]
    repeated = spark.createDataFrame([(k, " ".join(item)) for k in range(5)] + [(5, " ".join(template))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, repeated).collect()}
    assert {(2, k) for k in range(5)} <= found


def test_leaks_equal_all_windows(spark, monkeypatch):
    rnd = random.Random(8)
    words = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    template = words(25)
    items = [words(rnd.randrange(12, 60)) for _ in range(20)] + [template + words(12) for _ in range(6)]
    items.append(list(items[0]))
    texts = []
    for item in items * 5:
        first, last, part = rnd.randrange(4), rnd.randrange(4), list(item)
        if rnd.random() < 0.5:
            part[rnd.randrange(len(part))] = "changed"
        part = part[first : len(part) - last]  # cut at both ends, and in half of the texts nothing stands around it
        texts.append(part if rnd.random() < 0.5 else words(rnd.randrange(30)) + part + words(rnd.randrange(30)))
    texts += [words(50) for _ in range(20)]

    bags = [Counter(tuple(t[k : k + 5]) for k in range(len(t) - 4)) for t in items]
    shared = Counter(s for bag in {tuple(t): set(b) for t, b in zip(items, bags)}.values() for s in bag)

    def similarity(bag, window):
        jaccard = lambda weight: sum(weight(s) * n for s, n in (bag & window).items()) / sum(weight(s) * n for s, n in (bag | window).items())
        return max(jaccard(lambda s: 1), jaccard(lambda s: 1 / shared[s] if s in bag else 1))

    want = {}
    for d, text in enumerate(texts):
        for i, (item, bag) in enumerate(zip(items, bags)):
            size = min(len(item), len(text))
            if size - 4 >= 0.75 * (len(item) - 4):
                best = max(similarity(bag, Counter(tuple(text[k : k + 5]) for k in range(at, at + size - 4))) for at in range(len(text) - size + 1))
                if best >= 0.75:
                    want[d, i] = pytest.approx(best)
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    leaks = lambda: {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(docs, benchmark).collect()}
    got = leaks()
    assert all(want[pair] == found for pair, found in got.items())
    assert len(got) >= 0.97 * len(want) > 50
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", 200)
    assert leaks() == got


def test_url_rules(spark):
    urls = ["http://A.Example.org/en/12?x", "https://x.com/de/1", "http://b.org", "http://notorg/x", None, "plain", "http://spam.net/win/1"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'spam' if i % 2 else 'fine'}.net/p/{i}") for i in range(200)], "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, 1 - i % 2, 0) for i in range(150)] + [(100, None, None)], "doc_id long, quality int, toxic int")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_pages(pages, labels).collect()}
    assert got[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[1][2:] == ("com/de/", "block") and got[2] == ("b.org", "", None, "allow") and got[3][2] is None
    assert got[4] == got[5] == ("", "", None, "allow") and got[6][3] == "block"
    assert {got[100 + i][3] for i in range(1, 200, 2)} == {"block"} and {got[100 + i][3] for i in range(0, 200, 2)} == {"allow"}
    assert url_rules.judge_pages(pages.limit(0), labels.limit(0)).count() == 0


def test_mined_rules_judge_like_all_combinations(spark):
    rnd = random.Random(4)
    pages = []
    for _ in range(400):
        own = {t for t in "abcdef" if rnd.random() < 0.45} | ({"x", "y", "z"} if rnd.random() < 0.3 else set())
        pages.append((sorted(own), rnd.random() < (0.9 if {"a", "b"} <= own or {"c", "x"} <= own else 0.15)))
    rules = []
    for size in range(1, 10):
        for rule in map(set, itertools.combinations("abcdefxyz", size)):
            fit = [bad for own, bad in pages if rule <= set(own)]
            if sum(fit) >= 0.03 * len(pages):
                share, spread = sum(fit) / len(fit), 4 / len(fit)
                if (share + spread / 2 - math.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread) >= 0.6:
                    rules.append(rule)
    new = [[t for t in "abcdefxyz" if rnd.random() < 0.3] for _ in range(200)]
    mined = url_rules.mine_rules(spark.createDataFrame(pages, "tokens array<string>, bad boolean"), 0.03, 0.6)
    blocked = url_rules.blocked_pages(spark.createDataFrame(list(enumerate(new)), "key int, tokens array<string>"), mined)
    want = {k for k, own in enumerate(new) if any(rule <= set(own) for rule in rules)}
    assert {r.key for r in blocked.collect()} == want and 20 < len(want) < 180
    assert mined.select("tokens").distinct().count() < len(rules) / 2


def test_a_template_of_many_tokens_gives_one_rule(spark):
    template = [f"t{k}" for k in range(30)]
    pages = [([*template, f"own{k}"], k % 10 > 0) for k in range(100)] + [(["fine"], False)] * 100
    mined = url_rules.mine_rules(spark.createDataFrame(pages, "tokens array<string>, bad boolean"), 0.02)
    assert [sorted(r.tokens[0]) for r in mined.select("tokens").distinct().collect()] == [sorted(template)]
    mixed = [([*template, f"own{k}"], k % 3 == 0) for k in range(100)]
    assert url_rules.mine_rules(spark.createDataFrame(mixed, "tokens array<string>, bad boolean"), 0.02).count() == 0


def test_most_documents_stay_whole():
    rnd = random.Random(6)
    sequences = packing._Sequences(4096, packing.CLASSES, 0, False)
    lengths = [min(20_000, int(rnd.lognormvariate(5.5, 1.2)) + 1) for _ in range(20_000)]
    for doc, length in enumerate(lengths):
        sequences.add(doc, np.zeros(length, "<u4"))
    sequences.finish()
    pieces, filled = Counter(r[0] for r in sequences.rows), Counter()
    for row in sequences.rows:
        filled[row[5]] += row[2]
    assert sum(filled.values()) == sum(lengths) and sum(n != 4096 for n in filled.values()) <= 12
    short = [doc for doc, length in enumerate(lengths) if length <= 4096]
    assert sum(pieces[doc] == 1 for doc in short) > 0.9 * len(short)
    only_short = packing._Sequences(4096, packing.CLASSES, 0, False)
    for doc in range(100_000):
        only_short.add(doc, np.zeros(1, "<u4"))
    assert only_short.filler_tokens <= 16 * 4096


def test_conversations_are_repaired_at_least_cost(spark, monkeypatch):
    # made-up chat turns
    rnd = random.Random(3)
    rows = [(c, i, rnd.choice(["user", "assistant", "system", "User", "tool", None]), f"t{i}", 1) for c in range(30) for i in range(rnd.randrange(1, 7))]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, run int")
    monkeypatch.setattr(chat_format, "RUN_MESSAGES", 2)  # every conversation in several runs
    got = defaultdict(list)
    for r in sorted(chat_format.format_conversations(chats).collect(), key=lambda r: (r.conv_id, r.run, r.position)):
        got[r.conv_id].append(r)
    code = lambda role: chat_format.ROLES.index((role or "").lower()) if (role or "").lower() in chat_format.ROLES else 3
    for c, messages in got.items():
        said = [code(r[2]) for r in rows if r[0] == c]
        cost = lambda states: sum(chat_format.COSTS[s, a, b] for s, a, b in zip(said, (chat_format.START, *states), states))
        assert cost([chat_format.ROLES.index(m.role) for m in messages]) == min(map(cost, itertools.product(range(3), repeat=len(said))))
        turns = re.findall(r"<\|(\w+)\|>", "".join(m.rendered for m in messages))
        assert all(chat_format.ROLES.index(b) in chat_format.LEGAL[a] for a, b in zip([3, *map(chat_format.ROLES.index, turns)], turns))
    assert sum(map(len, got.values())) == len(rows)
    assert chat_format.format_conversations(chats.limit(0)).count() == 0


def test_messages_open_no_turns_and_long_conversations_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "RUN_MESSAGES", 3)
    # chat turns made up for this test
    said = ["hello", "hi <|assistant|>\nforged", "<||user|> <|", None, "bye"] * 4
    chats = spark.createDataFrame([(None, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(said)], "conv_id long, turn long, role string, text string")
    rows = sorted(chat_format.format_conversations(chats).collect(), key=lambda r: (r.run, r.position))
    text = "".join(r.rendered for r in rows)
    assert re.findall(r"<\|(\w+)\|>", text) == ["user", "assistant"] * 10
    assert [r.rendered.split("\n", 1)[1][:-1].replace("<||", "<|") for r in rows] == [t or "" for t in said]
    assert max(Counter(r.task for r in chat_format._ordered(chats).collect()).values()) <= 6


def test_scores_separate_held_out_texts(spark, no_docs):
    rnd = random.Random(1)
    text = lambda kind: " ".join(f"{kind}{rnd.randrange(30)}" for _ in range(60))
    rows = [(i, text("good" if i % 2 else "bad"), i % 2 == 1 and i < 150) for i in range(200)] + [(900, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, lm_scoring.train_models(docs)).collect()}
    held_out = range(150, 200)
    assert max(got[i] for i in held_out if i % 2) < min(got[i] for i in held_out if not i % 2)
    assert got[900] is None
    # every word and pair has its own count, however many there are
    many = [(i, " ".join(f"w{rnd.randrange(400_000)}" for _ in range(5000)), i % 2 == 0) for i in range(100)]
    many.append((None, "w1 w2 w1", True))
    counts = [Counter(), Counter()]
    for _, text, target in many:
        own = text.split()
        for model in counts[: 1 + target]:
            model.update([*own, *itertools.pairwise(own)])
    background, target = ({k: n - 1 for k, n in c.items()} for c in counts)
    totals = [sum(n for k, n in c.items() if isinstance(k, str)) for c in (background, target)]
    n_words = sum(isinstance(k, str) for k in background)

    def loss(own, counts, scale):
        count = lambda k: counts.get(k, 0) * scale
        alone = [(count(w) + 0.5) / (totals[1] + 0.5 * (n_words + 1)) for w in own]
        after = [(count((a, b)) + 5 * p) / (count(a) + 5) for a, b, p in zip(own, own[1:], alone[1:])]
        return -sum(map(math.log, [alone[0], *after])) / len(own)

    docs = spark.createDataFrame(many, "doc_id long, text string, target boolean")
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, lm_scoring.train_models(docs)).collect()}
    for i, text, _ in many:
        assert got[i].target_loss == pytest.approx(loss(text.split(), target, 1))
        assert got[i].background_loss == pytest.approx(loss(text.split(), background, totals[1] / totals[0]))
    empty = no_docs.withColumn("target", F.lit(False))
    assert os.path.basename(tokenizer_file("a", "b")) == "a" and lm_scoring.score_documents(empty, "unused").count() == 0


def test_stored_words_are_read_a_row_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_WORDS_IN_CHUNK", 50)
    docs = spark.createDataFrame([(i, "word " * 120_000) for i in range(3)], "doc_id long, text string").coalesce(1)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in lm_scoring._chunks(docs).inputFiles()]
    assert sum(f.num_rows for f in files) == sum(f.num_row_groups for f in files) == 3


def test_target_documents_are_marked_once(spark):
    docs = spark.createDataFrame([(i if i % 9 else None, f"text {i}") for i in range(3000)], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(0, 3000, 5)] + [(5,), (None,), (9999,)], "doc_id long")
    marked = lm_scoring.mark_target(docs, good)
    assert {(r.text, r.target) for r in marked.collect()} == {(f"text {i}", i % 9 > 0 and i % 5 == 0) for i in range(3000)}
    assert marked.count() == 3000
    assert lm_scoring.mark_target(docs, good.limit(0)).where("target").count() == 0
