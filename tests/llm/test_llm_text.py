"""Tokenisation, language, quality, fingerprints, benchmark passages and surrogates on built and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from made_up import ODD, documents, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloop.llm import contamination, fingerprints, language, pieces, quality, surrogates, token_files

PARTS = ["word", "b'll", " ", " ", "\n", "\t", " ", "é", "12", "!.", ",", "<|endoftext|>", "▁", "龘", "\x00", "\r\n"]


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(3)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(1500)] + ODD


def test_token_files_hold_the_library_ids_in_order(spark, mixed, scratch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    want, start = {}, 0
    for i, text in enumerate(mixed):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = f"{scratch}/tokens"
    token_files.write_tokens(documents(spark, mixed).repartition(5), path)
    found = token_files.read_index(spark, path).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in found} == want


def test_pieces_are_the_library_ones_and_cover_the_source(spark, mixed):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.encode_documents(documents(spark, mixed)).collect():
        text = mixed[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text) and r["decoded"] == library.decode(r["ids"])
        source = text.encode()
        for i, a, b in zip(r["ids"], r["begins"], r["ends"], strict=True):
            piece = library.id_to_piece(i)
            if not piece.startswith("<0x"):
                assert source[a:b].decode().replace(" ", "▁") in (piece, piece[1:])
        assert r["ends"][-1:] in ([], [len(source)])


def test_normalisation_follows_a_compiled_character_map():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    for text in ["ﬁ ½  ｱｲ ガ x", "Ⅳ Ä ㍿ é\t a  ", "", "plain"]:
        chars, begins, ends = pieces.Normalizer(spec)(text)
        assert chars.replace("▁", " ").strip() == library.normalize(text).replace("▁", " ").strip()
        assert len(chars) == len(begins) == len(ends) and (begins <= ends).all()
    chars, begins, ends = pieces.Normalizer(spec)("ﬁx")
    assert chars == "▁fix" and begins.tolist() == [0, 0, 0, 3] and ends.tolist() == [0, 3, 3, 4]


def test_language_is_learned_from_other_rows_and_undetermined_without_letters(spark):
    rng = random.Random(5)
    syllables = {"aa": "ba lo mi ku ra to", "bb": "chts erg ung lich sch pfe", "cc": "eau oix que ille ment"}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(20))
    rows = [(i, lang := "aa bb cc".split()[i % 3], text(lang)) for i in range(240)]
    docs = documents(spark, [(i, t) for i, _, t in rows]).drop("lang").join(spark.createDataFrame([r[:2] for r in rows], "doc_id long, lang string"), "doc_id")
    model = language.fit(docs, 40)
    found = docs.select("doc_id", "lang", language.held_out(F.col("doc_id")).alias("held"), language.identify(F.col("text"), model).alias("f")).collect()
    held = [r for r in found if r["held"]]
    assert held and all(r["held"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    assert sum(r["lang"] == r["f"]["lang_pred"] for r in held) / len(held) > 0.95
    odd = documents(spark, [*ODD, "12 !"])
    got = {r["doc_id"]: r["f"] for r in odd.select("doc_id", language.identify(F.col("text"), model).alias("f")).collect()}
    assert [i for i, f in got.items() if f["lang_pred"] == "und"] == [0, 1, 2, 10, 12] and all(0 <= f["score"] <= 1 for f in got.values())
    assert language.keep_identified(odd, model, 0).columns == odd.columns and language.keep_identified(odd, model, 0).count() == 8
    assert language.keep_identified(odd, language.train({})).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    shapes = language._shapes(3, 2)
    flat, change = rng.normal(0, 0.5, sum(int(np.prod(s)) for s in shapes.values())), None
    change = np.zeros_like(flat)
    codes, truth = rng.integers(97, 100, (4, 5)), np.array([0, 1, 1, 0, 1])
    p = language._unpack(flat, 3, 2)
    language._gradient(p, language._unpack(change, 3, 2), codes, truth)

    def loss():
        logs = language._log_probabilities(p, language._steps(p, "f", codes), language._steps(p, "b", codes[::-1]))
        return -logs[:, np.arange(5), truth].sum() / codes.size

    for k in np.flatnonzero(np.abs(change) > 1e-3)[::7]:
        flat[k] += 1e-2
        up = loss()
        flat[k] -= 2e-2
        down = loss()
        flat[k] += 1e-2
        assert abs((up - down) / 2e-2 - change[k]) < 5e-3


def test_quality_rules_separate_held_out_rows(spark):
    texts = [" ".join(words(i, 40)) if i % 2 else "SPAM $$$ " * 20 for i in range(400)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(400)] + [(None, 1, 1), (401, None, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_texts(docs, model).collect()}
    assert len(scores) == 400 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= quality.GOOD) == bool(i % 2) for i in range(400))
    assert model.weights and all(len(rule.parts) <= 3 for rule, _ in model.weights)
    for some in (labels.limit(0), labels.filter("quality = 1")):
        assert quality.score_texts(docs, quality.fit(docs, some)).select("score").distinct().count() == 1


def test_fingerprints_follow_how_much_texts_share(spark):
    a, b = words(1, 2000), words(2, 2000)
    texts = [" ".join(a), " ".join(a[:1000] + b[1000:]), " ".join(b), " ".join(a), *ODD]
    docs = documents(spark, texts).select("doc_id", fingerprints.anchors(F.col("text")).alias("s"))
    sketches = {r["doc_id"]: r["s"] for r in docs.collect()}
    pair = spark.createDataFrame([(sketches[i], sketches[j]) for i, j in ((0, 1), (0, 2), (0, 3), (4, 5))], "a array<struct<position:int,hash:long>>, b array<struct<position:int,hash:long>>")
    half, none, same, empty = (r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert 0.15 < half < 0.55 and none == 0 and same == empty == 1 and all(sketches.values())
    moved = documents(spark, [" ".join(a[:50]), " ".join(b[:7] + a[:50])]).select(fingerprints.anchors(F.col("text")).alias("a"))
    here, there = ({(x["position"] + k, x["hash"]) for x in r["a"]} for r, k in zip(moved.collect(), (7, 0), strict=True))
    assert here <= there and len(here) > 10  # anchors don't depend on what stands before them


def test_fingerprints_show_small_edits_and_short_common_passages_of_long_texts(spark):
    a, b = words(3, 20_000), words(4, 20_000)
    edit, passage = [*a[:9_000], "edited", *a[9_001:]], [*b[:500], *a[7_000:7_200], *b[700:]]
    pairs = [(a, edit), (a, passage), (["ha"] * 60, ["ha"] * 45)]
    rows = spark.createDataFrame([(i, " ".join(x), " ".join(y)) for i, (x, y) in enumerate(pairs)], "i int, x string, y string")
    rows = rows.select("i", fingerprints.anchors(F.col("x")).alias("x"), fingerprints.anchors(F.col("y")).alias("y"))
    found = rows.select("i", fingerprints.likeness(F.col("x"), F.col("y")).alias("f"), fingerprints.as_text(F.col("x")) != fingerprints.as_text(F.col("y")))
    (_, edited, e), (_, shared, s), (_, repeated, r) = sorted(found.collect())
    assert 0.999 < edited < 1 and 0.003 < shared < 0.007 and 0.7 < repeated < 0.8 and e and s and r


def test_next_rows_follow_in_descending_order_over_ranges(spark):
    ids = random.Random(1).sample(range(-500, 5000), 300)
    rows = fingerprints.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), ["text"], rows_per_range=20)
    order = sorted(ids, reverse=True)
    assert {r["doc_id"]: r["next_text"] for r in rows.collect()} == {i: str(order[(k + 1) % 300]) for k, i in enumerate(order)}


def test_benchmark_passages_equal_those_of_plain_search(spark):
    rng = random.Random(7)
    vocabulary = "a b c D é".split()
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, n)))
    items = [(k, text(7)) for k in range(12)] + [(3, "a b a b a"), (None, "c c c c"), (99, None)]
    docs = [text(40) for _ in range(60)] + ODD
    bench = spark.createDataFrame(items, "item_id long, text string")
    phrases = contamination.benchmark_phrases(bench, 4)
    assert contamination.split_words("A-b_9É") == [b"a", b"b", "9É".encode()]
    found = documents(spark, docs).select("doc_id", contamination.search(F.col("text"), phrases, 200).alias("f")).collect()
    for r in found:
        w, hit, held = contamination.split_words(docs[r["doc_id"]] or ""), set(), set()
        for item, q in ((i, contamination.split_words(t or "")) for i, t in items):
            for part in (q[j : j + 4] for j in range(max(len(q) - 3, min(len(q), 1)))):
                for k in range(len(w) - len(part) + 1):
                    if w[k : k + len(part)] == part:
                        hit |= set(range(k, k + len(part)))
                        held |= set() if item is None else {str(item)}
        spans = [x for a, b in zip(r["f"]["firsts"], r["f"]["afters"], strict=True) for x in range(a, b)]
        assert (r["f"]["n_words"], spans, r["f"]["items"]) == (len(w), sorted(hit), sorted(held))


def test_cutting_passages_leaves_the_rest_of_the_text(spark):
    passage = " ".join(words(9, 12))
    docs = documents(spark, ["Before, it: " + passage.upper().replace(" ", "; ") + "! After.", "clean  text", *ODD])
    cut = contamination.cut_passages(docs, contamination.Phrases([("1", passage)]))
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts == {0: "Before, it: ! After.", 1: "clean  text"} | {i + 2: t for i, t in enumerate(ODD)} and cut.columns == docs.columns
    assert contamination.cut_passages(docs, contamination.Phrases([])).exceptAll(docs).count() == 0


def test_surrogates_keep_format_identity_and_difference(spark):
    # Invented personal data.
    values = ["jo.doe7@mail.example.com", "+1 (983) 555-7102", "10.200.3.77", "4785380592391135", "Frau Anna Schmidt", "г-н Иван Петров"]
    secret = 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"'
    text = f"Write {values[0]} or call {values[1]}; {values[2]} {values[3]}. {values[4]}, {values[5]}: {secret} end"
    docs = documents(spark, [text, text.replace("Write", "Again"), "clean text 12.5 and 2024-03-01", *ODD])
    rows = {r["doc_id"]: r["f"] for r in docs.select("doc_id", surrogates.replace(F.col("text"), "k").alias("f")).collect()}
    new = rows[0]["text"]
    assert not any(v in new for v in [*values, "555-7102", "Schmidt", "Петров", secret[9:-1]]) and new.replace("Write", "Again") == rows[1]["text"]
    assert sorted(rows[0]["kinds"]) == ["card", "email", "ip", "name", "name", "phone", "secret"]
    stand_ins = {new[a:b] for a, b in zip(rows[0]["begins"], rows[0]["ends"], strict=True)}
    assert len(stand_ins) == 7 and any(s.split()[0] in surrogates.GIVEN_NAMES["f", "latin"] for s in stand_ins if " " in s)
    assert rows[2]["text"] == "clean text 12.5 and 2024-03-01" and all(rows[i + 3]["text"] == t for i, t in enumerate(ODD))
    key = hashlib.sha256(b"k").digest()
    assert len({surrogates.surrogate("phone", f"555-{i:04}", key) for i in range(3000)}) == 3000
    names = [*surrogates.LISTED, *(f"{a}{b}{c}" for a in "AEM" for b in "aeiou" for c in "nrs")]
    assert len({surrogates.surrogate("name", n, key) for n in set(names)}) == len(set(names))


def test_bare_names_other_full_names_and_compact_phone_numbers_are_found():
    # Invented personal data.
    text = "Smith wrote. Mr Smith called. Smith said Robert Miller and Miller's son have +4915112345678, +49 151 12345678, 015112345678 or 2125557102; 12.3456789"
    found = [(kind, text[a:b]) for kind, a, b in surrogates.find(text)]
    names = ["Smith", "Smith", "Smith", "Robert Miller", "Miller"]
    assert found == [*(("name", n) for n in names), *(("phone", n) for n in ("15112345678", "151 12345678", "015112345678", "2125557102"))]


def test_number_series_stay_and_phone_numbers_go():
    series = ["scored 25 30 45 points", "In 1990 1991 1992", "rows 100 200 3000 4000", "on 12-03-2024 14 15", "v 10.20.30", "call 25 30 45", "(1990) 1991 1992",
              "sums of 0.125 0.25 0.5", "pages 200-210 and 300-310", "2024-03-01 10 20 30", "size 1024 768 32", "In 1990 1991 1992 1993 1994", "sold 4000 4100 4200 4300"]
    # Invented phone numbers.
    phones = ["+1 (983) 555-7102", "(983) 555-7102", "983-555-7102", "983.555.7102", "06 12 34 56 78", "030 12345678", "tel. 555 01 02 33", "Call 983 555 7102", "+33 6 12 34 56 78"]
    assert {t: [*surrogates.find(t)] for t in series} == {t: [] for t in series}
    assert [[kind for kind, _, _ in surrogates.find(f"so {p}, then")] for p in phones] == [["phone"]] * len(phones)


def test_check_digits_stay_valid_and_given_names_stay_names():
    key = hashlib.sha256(b"k").digest()

    def valid(card):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(card.replace(" ", "")))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    # Published test numbers.
    for card in ("4111 1111 1111 1111", "378282246310005", "5555555555554444"):
        new = surrogates.surrogate("card", card, key)
        assert valid(card) and valid(new) and new != card and [c == " " for c in new] == [c == " " for c in card]
    assert not valid(surrogates.surrogate("card", "4111111111111112", key))
    assert len({surrogates.surrogate("card", f"411111111111{i:04}", key) for i in range(3000)}) == 3000
    for account in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"):
        new = surrogates.surrogate("iban", account, key)
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 and new != account and new[:2] == account[:2]
        assert [(k, f"to {account} now"[a:b]) for k, a, b in surrogates.find(f"to {account} now")] == [("iban", account)]
    cards = "paid by 4111 1111 1111 1111 or 3782-822463-10005 or 5555555555554444"
    assert [k for k, _, _ in surrogates.find(cards)] == ["card"] * 3
    assert not [*surrogates.find("DE88 ABCD EFGH IJKL MNOP")]
    for names in surrogates.GIVEN_NAMES.values():
        assert {surrogates.surrogate("name", n, key) for n in names} == set(names) and len(set(names)) == len(names)
    assert [k for k, _, _ in surrogates.find("Then Wei Zhang wrote to Robert Miller.")] == ["name", "name"]


def test_empty_tables(spark, scratch):
    none = documents(spark, ["x"]).limit(0)
    token_files.write_tokens(none, f"{scratch}/none")
    assert token_files.read_index(spark, f"{scratch}/none").count() == pieces.encode_documents(none).count() == 0
    assert contamination.cut_passages(none, contamination.Phrases([])).count() == language.keep_identified(none, language.fit(none)).count() == 0
    assert fingerprints.with_next(none.select("doc_id", "text"), ["text"]).count() == none.select(surrogates.replace(F.col("text"), "k")).count() == 0


def test_numerals_are_no_letters():
    assert language.WORD.findall("½ ² Ⅳ 7 a½b 三 é_") == ["a", "b", "三", "é"]


def test_words_are_found_fast_and_also_beside_rare_numerals():
    for text in ["½ ² Ⅳ 7 a½b 三 é_ " + "x" * 20, "Aa𐄇b 𝐀𝟏 𐌰𐌱 🄌c", "", "7"]:  # made-up text
        assert language.words_of(text) == language.WORD.findall(text.lower())
    text = "several plain words " * 20_000

    def seconds(find):
        started = time.process_time()
        find(text)
        return time.process_time() - started

    assert min(seconds(language.words_of) for _ in range(3)) < min(seconds(language.WORD.findall) for _ in range(3)) / 3
