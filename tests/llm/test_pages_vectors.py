"""Page text and vector search on small made-up tables."""

from __future__ import annotations

import numpy as np

from tidewater.llm.components import connected_components
from tidewater.llm.page_text import extract_text, main_text
from tidewater.llm.vector_search import integer_vectors, top_k


def test_only_the_article_remains(spark):
    def page(i, body):
        return (i, f"http://a.example/{i}", f"<html><head><title>t{i}</title></head><body><header>top"
                f"</header><nav><a>n{i}</a></nav><div>We use biscuits</div>{body}<footer>f</footer>")
    rows = [page(i, f"<article><h1>Head {i}</h1><p>a&amp;b <b>c</b>d<br>e<p>\n x  y </p>"
                 "<div class='ad'>buy</div><div id=comments><p>first!</p></div></article>")
            for i in range(4)]
    plain = [(i + 20, "http://b.example/", f"<body><div>Same line</div><script>if(a<b)</script>"
              f"<div>Own {i}</div><form>q</form>") for i in range(3)]
    odd = [(50, None, None), (51, "::bad url", ""), (52, "http://c.example", "no markup")]
    table = spark.createDataFrame([*rows, *plain, *odd, rows[0]], "page_id long, url string, html string")
    found = extract_text(table).collect()
    assert len(found) == table.count()
    text = {r.page_id: r.text for r in found}
    assert all(text[i] == f"Head {i}\na&b cd e\nx y" for i in range(4))
    assert [text[i] for i in (20, 21, 22)] == ["Own 0", "Own 1", "Own 2"]
    assert (text[50], text[51], text[52]) == ("", "", "no markup")
    assert extract_text(table.where("false")).count() == 0


def test_wrappers_with_marked_names_keep_their_article():
    """Made-up pages, alone and with a search form, a notice and long comments below."""
    text = "<h1>Head</h1><p>A long enough text of the page itself</p>"
    want = "Head\nA long enough text of the page itself"
    for page in (f"<div class='layout with-sidebar'><article>{text}</article></div>",
                 f"<article class='post no-comments'>{text}</article>",
                 f"<main class='has-banner'>{text}</main>",
                 f"<div class='layout sidebar'><main>{text}</main></div>",
                 f"<form id=aspnetForm><nav>menu</nav><div>{text}</div></form>"):
        for rest in ("", "<form>Search</form><div class='cookie'>We use biscuits</div>"
                         "<div id=comments><article>" + "first! " * 30 + "</article></div>"):
            assert main_text(f"<body>{page}{rest}</body>", None, frozenset()) == want


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)).round(1)  # rounding makes ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (None, [1.0] * 12),
           (1050, [1.0, 2.0]), rows[0]]
    table = integer_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"))
    found = top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert top_k(table.where("false"), table.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(500, i) for i in range(200, 260)] + [
        (7, 7), (None, 3), (900, 901), (901, 900)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == ({i: 1 for i in range(1, 61)} | {i: 200 for i in [500, *range(200, 260)]}
                     | {900: 900, 901: 900})
