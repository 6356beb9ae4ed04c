"""Page wrappers, the source audit and vector clusters against plain Python. All pages, texts and vectors are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from made_up import ODD, words

from ledgerloop.llm import centroids, divergence, wrappers


def page(url, html, page_id=0):
    return page_id, url, html, "x", "y", "z"


PAGES = "page_id long, url string, html string, text string, host string, wrapper string"


def texts_of(spark, rows):
    found = wrappers.extract(spark.createDataFrame([page(u, h, i) for i, (u, h) in enumerate(rows)], PAGES)).collect()
    assert len(found) == len(rows)
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_articles_are_read_without_what_surrounds_them(spark):
    article = (
        "<article><header><h1>A title</h1><div>by someone</div></header><p>First &amp; <b>bo</b>ld&nbsp;text<br>goes\n on<p>a < b"
        "<ul class='related'><li>more</li></ul><div class=ad-box>Buy!</div><table><tr><td>1<td>2</table>"
        "<section id=comments><p>nice!</p></section><script>if (a </p> b) c;</script></article>"
    )
    around = "<html><head><title>T</title><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>{}<aside>Side</aside><footer>&copy; us"
    want = "A title First & bold text goes on a < b 1 2"
    rows = [("http://a.example/1", around.format(article)), ("http://A.example/2", f"<form id=page>{around.format(article)}</form>")]
    assert texts_of(spark, [*rows, (None, around.format(article)), ("no address", article)]) == [want] * 4


def test_hosts_without_article_elements_are_read_by_what_changes(spark):
    rng = random.Random(3)
    rows, want = [], []
    for i in range(30):
        blocks = [" ".join(words(rng.randrange(10**6), 20)) for _ in range(rng.randint(1, 6))]
        advert = f"<div class='advert'>{rng.random()}</div>" if i % 3 else ""
        links = "".join(f"<li><a href=/{k}>link {rng.random()}</a></li>" for k in range(i % 5))
        body = "".join(f"<p>{b}</p>" for b in blocks)
        rows.append((f"https://b.example:80/{i}", f"<body><div>Our site</div><ul>{links}</ul>{advert}<div><h2>Story {i}</h2>{body}</div><div>All rights reserved</div>"))
        want.append(" ".join([f"Story {i}", *blocks]))
    assert texts_of(spark, rows) == want


def test_repeated_and_missing_elements_become_groups_and_options():
    def wrapper(*pages):
        first = wrappers.parse(pages[0], texts=False)
        for other in pages[1:]:
            wrappers.absorb(first, wrappers.parse(other, texts=False))
        return first

    def shown(node):
        inner = " ".join(map(shown, node.kids))
        return (f"({inner})" if node.label == "()" else node.label + (f"<{inner}>" if inner else "")) + "+" * node.many + "?" * node.opt

    assert shown(wrapper("<h1>a</h1><p>b</p>", "<h1>a</h1><p>b</p><p>c</p><p>d</p>")) == "<h1<#> p<#>+>"
    assert shown(wrapper("<h1>a</h1><p>b</p>", "<h1>a</h1><table></table><p>b</p>")) == "<h1<#> table? p<#>>"
    assert shown(wrapper("<h2>a</h2><p>b</p>", "<h2>a</h2><p>b</p><h2>c</h2><p>d</p>")) == "<(h2<#> p<#>)+>"


def test_odd_pages_do_not_fail(spark):
    deep = "<div>" * 3_000 + "deep" + "</div>" * 3_000
    long = "<article>" + "<p>word</p><h2>x</h2><ul></ul>" * 20_000 + "</article>"
    pages = [None, "", " \n", "just text", "<", "<p", "<!-- open", "<a href='x>y", deep, long, "<article></article>", "</p></div>end", "<a <b <c " * 20_000, "just text"]
    found = texts_of(spark, [("http://odd.example/", p) for p in pages])
    assert found[:3] == ["", "", ""] and found[9] == " ".join(["word x"] * 20_000) and found[10] == ""
    alone = [wrappers.page_text(p, None) for p in pages]
    assert alone[3] == alone[13] == "just text" and alone[8] == "deep" and alone[11] == "end"
    assert texts_of(spark, []) == []


def audited(docs, min_docs, top):
    """The audit, counted in plain Python."""
    term, small = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+"), {i: i + 32 for i in range(65, 91)}
    in_docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in docs:
        text, lang, source = (v or "" for v in row)
        found = term.findall(text.translate(small))
        in_docs[lang].update(set(found))
        counts[lang, source].update(found)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in names if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(values, 1)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_source_audit_equals_a_plain_count_also_when_digests_collide(spark, digest_bits, monkeypatch):
    monkeypatch.setattr(divergence, "TALLIES_HELD", 50)
    rng = random.Random(9)
    docs = [(" ".join(rng.choice(["Été", "the", "THE", f"w{chr(97 + rng.randrange(26))}", "x_y", "n0n"]) for _ in range(rng.randrange(40))), rng.choice(["en", "fr", None]), rng.choice("abc")) for _ in range(80)]
    docs += [(t, "odd", s) for t in ODD for s in (None, "s")] + [(None, "empty", "s"), ("once", "rare", None), ("twice", "rare", "r")]
    table = spark.createDataFrame([(i, *d, "a", 1) for i, d in enumerate(docs)], "doc_id long, text string, lang string, source string, term string, n int")
    found = [tuple(r) for r in divergence.audit(table, top=7, digest_bits=digest_bits).collect()]
    assert len(found) == len(set(found)) and set(found) == audited(docs, 3, 7)


def test_source_audit_of_nothing_is_empty(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def clustered(vectors, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(x) for x in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centres)]
    return Counter((i, k, d) for i, v in kept for d, k in [nearest(v)]), centres


def test_clusters_equal_an_exhaustive_search(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([rng.gauss(0, 1), 0.5, -0.25]) for _ in range(4)]) for i in range(300)]
    vectors += [(7, [0.5] * 4)] * 40 + [(None, [0.5] * 4), (900, None), (901, []), (902, [0.5] * 3), (903, [None, 0.0, 0.0, 0.0]), (904, [float("nan")] * 4), (905, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in vectors], "vec_id long, embedding array<double>, cluster int, x int")
    found, centres = centroids.cluster(table, clusters=9, size=4)
    want, want_centres = clustered(vectors, 9, 5)
    assert Counter(tuple(r) for r in found.collect()) == want and centres.tolist() == want_centres


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, _ = centroids.cluster(spark.createDataFrame([(1, [0.1, 0.2]), (2, [0.3, 0.4])], schema), size=2)
    assert sorted((r["vec_id"], r["distance"]) for r in found.collect()) == [(1, 0), (2, 0)]
    assert centroids.cluster(spark.createDataFrame([], schema), size=2)[0].count() == 0


def test_the_search_skips_no_centroid_that_is_as_near():
    rng = np.random.default_rng(1)
    x, c = rng.integers(-3, 4, (2_000, 6)), rng.integers(-3, 4, (50, 6))
    number, distance = centroids.nearest(x, c)
    every = np.square(x[:, None] - c).sum(2)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()
