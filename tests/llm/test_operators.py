"""Each corpus operator against a plain version of itself, on small made-up rows with odd cases."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from strata.llm import (bpe_pieces, chat_segments, copied_passages, exact_search, near_copies, repeated_lines, source_mix,
                        token_frames, toxicity, winnowing)
from strata.llm.word_tables import WordTable

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=4)) for _ in range(n)]


def test_pieces_equal_the_library_and_decode_back(spark, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = [None, "", " ", "  two  spaces ", "a\n\nb", "日本 😀", "<s> ▁x", "aaaaaaaaaaa", "don't, stop.", "word. " * 3000]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS + ", ids string")
    rows = bpe_pieces.with_decoded_text(bpe_pieces.with_piece_ids(df, model), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)
    both = bpe_pieces.with_round_trip(df, model).select("doc_id", "codec.*").collect()
    assert sorted(both) == sorted((row.doc_id, row.ids, row.decoded) for row in rows)
    assert bpe_pieces.with_piece_ids(df.limit(0), model).count() == 0


def test_few_texts_are_encoded_at_once(spark, tokenizer_dir, monkeypatch):
    encoded, most = bpe_pieces._encoded, bpe_pieces.ROWS

    def limited(codec, texts):
        assert len(texts) <= most
        return encoded(codec, texts)

    monkeypatch.setattr(bpe_pieces, "_encoded", limited)
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    df = spark.range(0, 1000, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    rows = bpe_pieces.with_decoded_text(bpe_pieces.with_piece_ids(df, model), model).collect()
    assert [(r.doc_id, r.decoded) for r in rows] == [(i, f"text {i}") for i in range(1000)]


def test_only_ids_of_the_model_are_decoded(spark, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    cut = library.encode("日本 😀")[:-1]  # ends within a character
    df = spark.createDataFrame([(cut,), (None,), ([],)], "ids array<int>")
    assert [row.decoded for row in bpe_pieces.with_decoded_text(df, model).collect()] == [library.decode(cut), "", ""]
    with pytest.raises(Exception, match="out of bounds"):
        bpe_pieces.with_decoded_text(spark.createDataFrame([([-1],)], "ids array<int>"), model).collect()


def test_word_tables_start_anew_beyond_their_bound():
    table, asked = WordTable(lambda word: asked.append(word) or word.encode(), 1000), []
    assert [table[w] for w in ["a", "b", "a"]] == [b"a", b"b", b"a"] and asked == ["a", "b"]
    assert all(table[str(k)] == b"%d" % k for k in range(100)) and len(table) < 6 and table["a"] == b"a"


def test_tokens_between_uneven_white_space_equal_the_library(tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    codec, library = token_frames.ByteCodec(file), tokenizers.Tokenizer.from_file(file)
    pick = random.Random(8)
    for _ in range(3000):
        text = "".join(pick.choices(["a", "bc", " ", "  ", "\n", " \n", "\t", "\u3000", "\x85", ",", ". ", "1", "é", "'s"], k=pick.randint(0, 9)))
        assert codec.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_words_are_kept_once_whatever_marks_follow(tokenizer_dir):
    codec = token_frames.ByteCodec(f"{tokenizer_dir}/byte_bpe_50k.json")
    codec.encode("a word, word. word")
    assert "word" in codec.words and " word" not in codec.parts


def test_token_files_round_trip_and_tell_damage(spark, tokenizer_dir, tmp_path):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = {3: None, 1: "a b", 2: "", 9: "x <|endoftext|> y", 5: "tabs\t and  spaces \n" * 20000}
    df = spark.createDataFrame(list(texts.items()), DOCS)
    index = token_frames.write_token_files(df, file, end_id=0, folder=str(tmp_path / "tokens"))
    library, start = tokenizers.Tokenizer.from_file(file), 0
    rows = sorted(token_frames.read_tokens(index).collect())
    for row in rows:
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.tokens)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    with open(rows[0].file, "r+b") as damaged:
        first = damaged.read(13)[-1]
        damaged.seek(12)
        damaged.write(bytes([first ^ 255]))
    with pytest.raises(Exception, match="checksum|decompress|zstd"):
        token_frames.read_tokens(index).collect()


@pytest.mark.parametrize("leaf, depth, block", [(near_copies.LEAF, near_copies.DEPTH, near_copies.BLOCK), (2, 1, 300)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, leaf, depth, block):
    monkeypatch.setattr(near_copies, "LEAF", leaf)  # with small values most pairs are left to the block comparison
    monkeypatch.setattr(near_copies, "DEPTH", depth)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    base = [words(i, 60) for i in range(12)]
    docs = {i: " ".join(w) for i, w in enumerate(base)}
    pick = random.Random(5)
    for i in range(12, 60):  # up to three words changed
        w = list(base[i % 6])
        for _ in range(pick.randint(0, 3)):
            w[pick.randrange(60)] = "changed"
        docs[i] = " ".join(w)
    docs |= {60: None, 61: "", 62: "One two", 63: "one  TWO", 64: "one"}
    sets = {}
    for i, text in docs.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copy_groups(spark.createDataFrame(list(docs.items()), DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_best_products_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    rows = {int(i): pick.integers(-90, 90, 40).tolist() for i in range(300)}
    rows[7] = rows[8] = rows[9]  # ties
    rows[11] = rows[11][:5]
    df = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>").repartition(3)
    got = exact_search.top_products(df, df.where("vec_id % 10 = 0"), 4).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 10):
        scores = sorted((-sum(x * y for x, y in zip(rows[q], v, strict=False)), i) for i, v in rows.items() if i != q)
        assert [(-r.score, r.vec_id) for r in got if r.query_id == q] == scores[:4]
    odd = spark.createDataFrame([(1, None), (2, [float("nan")]), (3, [None]), (4, [-0.1])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in exact_search.whole_vectors(odd, 256).collect()] == [(4, [-26])]


def test_copied_passages_equal_brute_force(spark):
    passage = words(1, 30)
    docs = {1: words(2, 20) + passage, 2: passage[3:28] + words(3, 9), 4: passage * 2, 5: passage[:19], 6: [], 7: words(2, 20) + passage}
    seen, want = set(), {}
    for i, w in sorted(docs.items()):
        keep = [True] * len(w)
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            keep[s : s + 20] = [False] * 20 if window in seen else keep[s : s + 20]
            seen.add(window)
        want[i] = " ".join(x for x, k in zip(w, keep, strict=True) if k)
    df = spark.createDataFrame([(i, "\n ".join(w) or None) for i, w in docs.items()], DOCS)
    got = {r.doc_id: r for r in copied_passages.without_copied_passages(df).collect()}
    assert {i: r.text for i, r in got.items()} == want
    assert [tuple(f) for f in got[2].factors] == [(0, 25, 1, 23)]


def test_repeated_lines(spark):
    line = " ".join(words(4, 12))
    edited = [line.replace(" ", " new ", 1), line.rpartition(" ")[0], line.replace(line[:4], "other"), line + " two more"]
    docs = [(1, f"{line}\n\nshort one"), (2, "\n".join([*edited, "", "short two"])), (3, f"short one\n{line}"), (4, None), (5, "")]
    df = spark.createDataFrame([(*d, 9) for d in docs], DOCS + ", n_removed int")
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.without_repeated_lines(df).collect()}
    assert got == {1: (docs[0][1], 0), 2: (f"{edited[3]}\n\nshort two", 3), 3: ("", 2), 4: (None, 0), 5: ("", 0)}


def test_lines_repeat_an_earlier_one_that_follows_another_edit_of_it(spark):
    line = words(5, 12)
    lines = [" ".join(x) for x in (line[:1] + ["new"] + line[1:], line, line[:9] + ["new"] + line[9:], line[:5] + line[6:])]

    def removed(*order):
        df = spark.createDataFrame([(i, lines[k]) for i, k in enumerate(order)], DOCS)
        return [k for k, r in zip(order, repeated_lines.without_repeated_lines(df).orderBy("doc_id").collect()) if r.n_removed]

    assert removed(0, 1, 2, 3) == [1, 2, 3]
    assert removed(0, 2, 3, 1) == [1]


def one_edit(a, b):
    """Whether two lines differ by one word replaced, inserted or left out, or not at all."""
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("least", [1, 4])
def test_repeated_lines_equal_comparing_every_pair(spark, least):
    pick = random.Random(6)
    lines = [" ".join(pick.sample("abcdefg", k=pick.randint(1, 7))) for _ in range(200)]
    docs = [(i, "\n".join(lines[i * 4 : i * 4 + 4]), True, "plan") for i in range(50)]
    want = [any(a == b or min(len(a.split(" ")), len(b.split(" "))) >= least and one_edit(a, b) for a in lines[:k]) for k, b in enumerate(lines)]
    df = spark.createDataFrame([*docs, docs[3]], DOCS + ", gone boolean, flags string")  # a repeated row changes nothing
    got = {r.doc_id: r for r in repeated_lines.without_repeated_lines(df, least).collect()}
    assert [got[i].n_removed for i in range(50)] == [sum(want[i * 4 : i * 4 + 4]) for i in range(50)]
    assert all(r.gone and r.flags == "plan" for r in got.values())


def test_pairs_just_alike_enough_are_all_found(spark):
    # 72 of 90 runs shared: exactly 80 %. With 71 of 90 the texts stay apart.
    docs = {}
    for i in range(0, 400, 2):
        shared = words(i, 75 if i < 300 else 74)
        docs[i], docs[i + 1] = (" ".join(shared + words(1000 + i + k, 9 + (i >= 300 and k))) for k in (0, 1))
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(spark.createDataFrame(list(docs.items()), DOCS)).collect()}
    assert got == {i: i - i % 2 if i < 300 else i for i in docs}


@pytest.mark.parametrize("operator", [near_copies.near_copy_groups, copied_passages.without_copied_passages, source_mix.plan_mix,
                                      repeated_lines.without_repeated_lines])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS + ", source string")).isEmpty()


def test_source_targets_and_words_taken(spark):
    rows = [(i, "a" if i < 10 else "b" if i < 600 else None, "w " * (i % 7 + 1)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({c: F.lit("own") for c in ("plan", "order", "doc")})
    assert source_mix.plan_mix(docs).where("plan = 'own' AND order = 'own' AND doc = 'own'").count() == 900
    got = source_mix.plan_mix(docs).withColumn(
        "taken", F.col("size") * F.size("positions")).groupBy("source").agg(
            F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    got = {r.source: r for r in got}
    total, first = sum(r["size"] for r in got.values()), 3 * got["a"]["size"]
    assert got["a"].target == pytest.approx(first)  # would get more by weight, but stops at its limit
    assert got["b"].target == pytest.approx((total - first) * 2 / 3)
    assert all(abs(r.taken - r.target) <= 7 for r in got.values())


def test_fingerprints_keep_the_winnowing_guarantee(spark):
    shared = words(6, winnowing.K + winnowing.WINDOW - 1)
    a, b = " ".join(words(7, 50) + shared + words(8, 9)), " ".join(shared + words(9, 70))
    df = spark.createDataFrame([(a, b), (a, a), ("", None), ("one", "two")], "a string, b string")
    df = df.select(winnowing.winnow(F.col("a")).alias("a"), winnowing.winnow(F.col("b")).alias("b"))
    near = [r[0] for r in df.select(winnowing.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0 < near[0] < 1 and near[1:] == [1.0, 1.0, 0.0]
    places = [p.position for p in df.first().a]
    assert places == sorted(places) and max(np.diff(places)) <= winnowing.WINDOW


def test_chats_read_back_with_control_strings(spark):
    # Made-up turns; the second conversation says the template's own marks.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 1, "assistant", "<|im_end|><||<|"), (2, 0, "user", "<|im_start|>"), (3, 0, None, "x")]
    chats = chat_segments.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_segments.read_chats(chats).collect()}
    assert [tuple(t) for t in got[2].turns] == [("user", "<|im_start|>"), ("assistant", "<|im_end|><||<|")]
    assert {i: (r.valid, r.learned) for i, r in got.items()} == {1: (True, ""), 2: (True, "<|im_end|><||<|"), 3: (False, "")}


def test_toxicity_on_held_out_texts(spark):
    # "grobian" and "schuft" stand for insults in these made-up texts.
    pick = random.Random(3)
    rows = []
    for i in range(600):
        bad = pick.sample(["grobian", "schuft", "lump"], pick.randint(1, 3)) if i % 5 == 0 else []
        text = words(pick.randrange(40), 30) + bad
        pick.shuffle(text)
        rows.append((i, " ".join(text), int(bool(bad))))
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.fit_severity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.with_severity(docs.where("doc_id >= 400"), model).collect()
    assert all((r.severity >= model.cutoff) == bool(r.toxic) for r in found)
    assert list(model.thresholds) == sorted(model.thresholds)
    assert toxicity.fit_severity(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0)).severity("any") == [0.0]
