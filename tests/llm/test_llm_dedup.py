"""Line, substring and SimHash deduplication against brute-force versions, and on odd rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from made_up import ODD, documents, words

from ledgerloop.llm import lines, simhash, substrings
from ledgerloop.operators.components import connected


def edited(parts: list[str], rng: random.Random, share: float) -> list[str]:
    return [f"new{rng.random()}" if rng.random() < share else w for w in parts]


@pytest.fixture(scope="module")
def related():
    """Texts that share lines, passages and near copies; a few of them very often."""
    rng = random.Random(4)
    stock = [words(k, rng.randint(3, 40), 300) for k in range(12)]
    out = []
    for _ in range(90):
        picked = [edited(rng.choice(stock[:3] if rng.random() < 0.6 else stock), rng, rng.choice([0, 0.02, 0.05, 0.3])) for _ in range(rng.randint(1, 5))]
        out.append(rng.choice(["\n", " "]).join(" ".join(p) for p in picked))
    return [*out, "ha " * 60, "ha " * 45, *ODD]


def test_repeated_lines_are_those_that_resemble_an_earlier_one(spark, related):
    want, seen = set(), []
    for i, text in enumerate(related):
        for k, line in enumerate((text or "").split("\n")):
            w = re.findall(r"[^ \t\n\v\f\r]+", line)
            structure = len(w) < 5 and (line[:1] in (" ", "\t") or not any(c.isalnum() for c in line) or line.endswith(("{", "(", "[", ";", "):")))
            runs = set() if structure else {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))}
            if runs and any(len(runs & s) / len(runs | s) >= 0.8 - 1e-9 for s in seen):
                want.add((i, k))
            if runs:
                seen.append(runs)
    found = lines.repeated_lines(documents(spark, related)).collect()
    assert {(r["doc_id"], r["line"]) for r in found} == want and len(found) == len(want) > 50
    assert all((r["of_doc"], r["of_line"]) < (r["doc_id"], r["line"]) and r["similarity"] >= 0.8 - 1e-9 for r in found)


def test_dropping_repeated_lines_keeps_columns_and_clean_texts(spark):
    a, b = " ".join(words(1, 9)), " ".join(words(2, 9))
    docs = documents(spark, [(1, f"{a}\n{b}"), (2, f"short\n{a}"), (3, b), (4, None), (5, ""), (None, a), (6, "short"), (7, "new")])
    kept = lines.drop_repeated(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, f"{a}\n{b}"), (2, "short"), (4, None), (5, ""), (None, a), (7, "new")}


def test_indentation_does_not_make_a_line_longer(spark):
    code = "if (a) {\n    if (b) {\n        c();\n    }\n    }\n}"
    spaced = "one two\tthree  four five six"
    docs = documents(spark, [code, code.replace("c()", "d()"), spaced, f"   {' '.join(spaced.split())}"])
    assert [(r["doc_id"], r["line"], r["of_doc"]) for r in lines.repeated_lines(docs).collect()] == [(3, 0, 2)]


def test_short_lines_and_scripts_without_blanks_are_compared(spark):
    texts = ["See also", "1\t2\t3", "今日はとても良い天気です", "  今日はとても良い天気です", "}", "", "  return x", "---"]
    found = lines.repeated_lines(documents(spark, ["\n".join(texts), "\n".join(texts)])).collect()
    assert {(r["doc_id"], r["line"]) for r in found} == {(0, 3), (1, 0), (1, 1), (1, 2), (1, 3)}


def test_every_line_can_be_compared(spark):
    texts = ["  }\nx = 1;\n\n", "  }\nx = 1;\n\n"]
    found = lines.repeated_lines(documents(spark, texts), structure=None).collect()
    assert {(r["doc_id"], r["line"]) for r in found} == {(1, 0), (1, 1)}


def test_repeated_passages_go_where_they_start_later(spark, related, monkeypatch):
    want, seen = {}, set()
    for i, text in enumerate(related):
        w = (text or "").encode().split()
        gone = set()
        for k in range(len(w) - 19):
            passage = tuple(w[k : k + 20])
            if passage in seen:
                gone |= set(range(k, k + 20))
            seen.add(passage)
        want[i] = (len(w), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    for many in (substrings.MANY, 3):  # also with anchors that are split because many texts share them
        monkeypatch.setattr(substrings, "MANY", many)
        found = substrings.remove_repeats(documents(spark, related)).collect()
        assert {r["doc_id"]: (r["n_words"], r["kept"]) for r in found} == want


def test_rows_without_an_id_or_with_the_same_one_are_cut_apart(spark):
    a, b, c = (words(k, 30) for k in (21, 22, 23))
    for key in (None, 7):
        # The second and third repeat the first's passage, the fourth is clean there, the last two are equal.
        texts = [" ".join(x) for x in (a, a + b, b + c, words(24, 60), words(25, 30), words(25, 30))]
        found = substrings.remove_repeats(documents(spark, [(key, t) for t in texts])).collect()
        assert sum(len(r["kept"].split()) for r in found) == 30 * 3 + 60 + 30
        assert sum(r["kept"] == texts[3] for r in found) == sum(r["kept"] == texts[4] for r in found) == 1


def test_suffix_automaton_gives_matching_statistics():
    rng = random.Random(1)
    automaton, past = substrings.SuffixAutomaton(), []
    for _ in range(40):
        text = [rng.choice("ab") for _ in range(rng.randint(1, 12))]
        for end, size in enumerate(automaton.stream(text), 1):
            earlier = [*past, text[: end - 1]]
            longest = max((n for n in range(end + 1) if n == 0 or any(t[k : k + n] == text[end - n : end] for t in earlier for k in range(len(t) - n + 1))), default=0)
            assert size == longest
        past.append(text)


def plain_fingerprint(text: str) -> int:
    w = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(len(w) - 2, min(len(w), 1)))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_those_of_all_pairs(spark, related):
    prints = [plain_fingerprint(t or "") for t in related]
    group = list(range(len(prints)))
    for _ in prints:
        for i, j in combinations(range(len(prints)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group[i] = group[j] = min(group[i], group[j])
    docs = documents(spark, related)
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    kept = simhash.keep_first(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 180)] + [(7, 7), (300, 299)]
    random.Random(2).shuffle(links)
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {k: 100 for k in range(101, 180)} | {300: 299}


def test_empty_tables_and_null_ids(spark):
    none = documents(spark, ["x"]).limit(0)
    assert lines.repeated_lines(none).count() == lines.drop_repeated(none).count() == 0
    assert substrings.remove_repeats(none).count() == simhash.near_duplicates(none).count() == simhash.keep_first(none).count() == 0
    text = " ".join(words(5, 30))
    twice = documents(spark, [(None, text), (3, text), (3, text)])
    assert sorted((r["doc_id"] or -1, r["kept"]) for r in substrings.remove_repeats(twice).collect()) == [(-1, text), (3, ""), (3, "")]
    assert {r["component_id"] for r in simhash.near_duplicates(twice).collect()} == {3}


def test_repeats_are_settled_before_whole_texts_are_shuffled(spark, capsys):
    passage = " ".join(f"word{i}" for i in range(30))
    found = substrings.remove_repeats(documents(spark, [(1, passage), (2, f"{passage} end")]))
    found.explain()
    assert "MapInPandas" not in capsys.readouterr().out  # so the shuffled stretches needn't be kept beside the texts
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {1: passage, 2: "end"}
