"""Page texts and nearest vectors against brute force, on made-up pages and vectors."""

from __future__ import annotations

from itertools import product

import numpy as np

from cinestar.llm.main_text import extract_main_text, main_text, minimum_cut
from cinestar.llm.vector_graph import SEARCH_BEAM, VectorGraph, nearest_vectors


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(1)
    for _ in range(30):
        evidence = rng.normal(size=6).round(2).tolist()
        edges = [(a, b, round(float(rng.random()), 2)) for a in range(6) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            single = sum(max(e, 0) if not own else max(-e, 0) for e, own in zip(evidence, labels))
            return single + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert abs(cost(minimum_cut(evidence, edges)) - min(map(cost, product((True, False), repeat=6)))) < 1e-6


def test_main_text(spark):
    page = (
        '<title>T</title><nav><a href="/x">Menu</a></nav><article><h1>Head &amp; line</h1><p>One\n two.<p>Three<br>four.</article>'
        f'<div id="comments"><p>{"A reader comments. " * 20}</p></div><script>"</p>"</script><footer>c</footer>'
    )
    assert main_text(page) == "Head & line\nOne two.\nThree four."
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert [r["text"] for r in extract_main_text(pages).orderBy("page_id").collect()][1:] == ["", ""]


def test_names_of_outer_boxes_do_not_empty_a_page():
    words = "Plain words of a made-up article, long enough to be read as prose by itself. "
    body = f"<h1>Head</h1><p>{words * 3}</p><p>Short.</p>"
    text = f"Head\n{(words * 3).strip()}\nShort."
    extra = '<nav><a href="/x">Menu</a></nav>', "<footer>Imprint</footer>"
    for page in (
        f'<body class="single has-sidebar">{extra[0]}<article>{body}</article>{extra[1]}</body>',
        f'<body class="sidebar">{extra[0]}<div>{body}</div>{extra[1]}</body>',
        f'<article class="post category-social">{body}</article>{extra[1]}',
        f'<form id="aspnetForm">{extra[0]}<div>{body}</div>{extra[1]}</form>',
        f'<form>{extra[0]}<div class="content">{body}</div>{extra[1]}</form>',
        f'<div class="content">Hello</div><div class="widget"><main>{body}</main></div>',
        f'<div class="content">Hello</div><div class="widget"><article>{body}</article></div>',
    ):
        assert main_text(page).removeprefix("Hello\n") == text
    long = (words * 20).strip()
    boxed = f'<article>{body}</article><div class="promo"><div><p>{long}</p><p>{words}</p></div></div>'
    assert main_text(boxed) == f"{text}\n{long}"
    assert main_text(f'<article>{body}</article><div class="related"><article class="comment">{words}</article></div>') == text


def test_only_unseen_elements_are_dropped():
    for markup, shown in (
        ("<title-bar>Bar</title-bar>", "Bar"),
        ("<button-group>Group</button-group>", "Group"),
        ('<svg class="icon"/>', ""),
        ("<svg viewBox='0 0 1 1' />", ""),
        ("<svg><text>drawn</text></svg>", ""),
        ("<svg>", ""),
        ('<iframe src=/a/>framed</iframe >', ""),
        ("<datalist><option>One<option value='2'>Two</datalist>", ""),
        ("<select><option>One<option>Two</select>", ""),
        ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>", "x=2"),
        ("<SCRIPT>if (a<b) '</p>'</SCRIPT\n>", ""),
    ):
        page = f"<article><p>Before {markup} after.</p><p>The rest.</p></article>"
        assert main_text(page) == " ".join(f"Before {shown} after.".split()) + "\nThe rest.", markup
    assert main_text("<article><p>Text.</p><script>cut('off") == "Text."


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16)).round(3)
    points[5:40] = points[0]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10, shard_vectors=1000).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        best = [k for k in np.lexsort((np.arange(3000), distance)).tolist() if k != query][:10]
        hits += len(set(best) & set(found[query]))
    assert found[0] == list(range(5, 15))
    assert hits >= 0.9 * 300
    assert nearest_vectors(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_one_graph_of_many_vectors():
    points = np.random.default_rng(3).normal(size=(8000, 32))
    near, _ = VectorGraph(points).search(points[:200].astype(np.float32), SEARCH_BEAM)
    hits = 0
    for query, found in enumerate(near):
        best = np.argsort(((points - points[query]) ** 2).sum(1))[:11]
        hits += len(set(best.tolist()) & set(found[:11].tolist()))
    assert hits >= 0.95 * 200 * 11
