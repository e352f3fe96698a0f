"""Operators that relate documents to each other, against brute force."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cubewright.llm import neighbours, packing, simhash, web_text
from cubewright.llm.components import components


def test_links_equal_brute_force(spark):
    draw = random.Random(1)
    centres = [draw.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(12)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert sorted((r.a, r.b) for r in found) == sorted(near)


@pytest.mark.parametrize("n", [10, 2_000_000_000])
def test_thresholds_cover_every_distance(n):
    parts = simhash.plan_parts(np.full((64, 64), n / 4) + np.eye(64) * n / 4, n)
    assert sum(t + 1 for _, t in parts) == simhash.MAX_BITS + 1
    assert len({b for bits, _ in parts for b in bits}) == sum(len(bits) for bits, _ in parts)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (1, 0)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 50)}


def plain_best_fit(counts, size):
    rooms = []
    for length in sorted((length for length, n in counts.items() for _ in range(n)), reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            rooms.append(size - length)
        else:
            rooms[rooms.index(room)] = room - length
    return len(rooms)


def test_plans_need_no_more_sequences_than_plain_best_fit():
    draw = random.Random(2)
    for size in (10, 64, 4096):
        for _ in range(20):
            counts = {draw.randint(1, size): draw.randint(1, 30) for _ in range(draw.randint(1, 20))}
            slots, sequences = packing.plan(counts, size)
            assert -(-sum(length * n for length, n in counts.items()) // size) <= sequences <= plain_best_fit(counts, size)
            assert {length for length, *_ in slots} == set(counts)


def test_neighbours_reach_their_recall(spark):
    """Invented vectors in loose groups, with many copies of one and some that cannot be compared."""
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(40, 16)).repeat(50, axis=0) + 0.4 * draw.normal(size=(2000, 16))
    vectors[500:900] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [None] * 16), (None, [1.0] * 16), rows[0]]
    table = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "v")
    found, compared = {}, {}
    for r in neighbours.neighbours(table, table.filter("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        compared[r.query_id] = r.compared
        a, b = vectors[r.query_id], vectors[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-14)
    assert [found[550][i] for i in range(1, 6)] == [500, 501, 502, 503, 504]  # equal scores go by the smaller id
    assert np.mean(list(compared.values())) < 0.3 * 1601  # different vectors
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    met = 0
    for i in range(0, 2000, 50):
        others = np.delete(np.arange(2000), i)
        best = others[np.lexsort((others, -np.round(unit[others] @ unit[i], 12)))][:5]
        assert sorted(found[i]) == [1, 2, 3, 4, 5]
        met += len(set(found[i].values()) & set(best.tolist()))
    assert set(found) == set(range(0, 2000, 50)) and met >= 0.9 * 200


def test_few_vectors_are_all_compared(spark):
    vectors = [[1.0, 0.0], [1.0, 0.1], [0.0, 2.0], [-1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>")
    rows = neighbours.neighbours(table, table).collect()
    assert [r.vec_id for r in sorted(rows) if r.query_id == 0] == [1, 2, 3]
    assert len(rows) == 12 and {r.compared for r in rows} == {4}


def test_main_text_follows_the_host(spark):
    """Invented pages; on the short one the comments alone would outweigh the article."""
    page = lambda text: (f"<body><nav><a href=/>Home</a></nav><div class='c-12'><h1>A &amp; B</h1><p>{text}<br>end"
                         "<p>Next</div><div class=r><p>Someone wrote a long remark below</div><footer>f</footer>")
    rows = [(i, f"https://a.example/{i}", page("long text " * 30)) for i in range(5)]
    rows += [(9, "https://a.example/9", page("short")), (10, None, None), (11, "::", ""), (12, "x", "<script>1</script>")]
    texts = {r.page_id: r.text for r in web_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'old' AS text")).collect()}
    assert texts[9] == "A & B\nshort end\nNext"
    assert texts[0] == "A & B\n" + "long text " * 30 + "end\nNext"
    assert (texts[10], texts[11], texts[12]) == ("", "", "")


def test_main_text_knows_several_templates(spark):
    """Invented pages: two templates on one host, and a page like no other; all have a line where the first has its text."""
    first = lambda text: f"<body><div class=a><p>{text}</div>"
    rows = [(i, "https://a.example/", first("long text " * 60)) for i in range(8)]
    rows += [(10 + i, "https://a.example/", first("By A. Writer") + f"<div class=b><p>{'other text ' * 50}</div>") for i in range(4)]
    rows += [(20, "https://a.example/", first("By A. Writer") + f"<div class=c><p>{'rare text ' * 50}</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in web_text.main_text(pages).collect()}
    assert texts[0] == ("long text " * 60).strip()
    assert ("other text " * 50).strip() in texts[10] and ("rare text " * 50).strip() in texts[20]


def test_main_text_keeps_title_and_intro():
    """Invented pages whose text stands mostly in an inner container."""
    body, links = f"<div class=body><p>{'long text ' * 90}</div>", "<ul>" + "<li><a href=/x>Another page</a>" * 9 + "</ul>"
    intro = "<h1>Title</h1><p>" + "An intro. " * 10 + "</p>"
    wanted = ["Title", ("An intro. " * 10).strip(), ("long text " * 90).strip()]
    text = lambda html: web_text.extract(html, None).split("\n")
    assert text(f"<body><div id=content>{intro}{body}</div>{links}") == wanted
    assert text(f"<body><div id=page><div id=content>{intro}<div>{body}</div></div>{links}</div>") == wanted
    assert text(f"<body>{intro}{body}<footer>f</footer>") == wanted
    assert text(f"<body><div class=top>{intro}</div>{body}") == wanted


def test_main_text_loses_no_part_of_an_article(spark):
    """Invented pages: articles in two parts or at a rare place, code, tips, and an advert within an advert."""
    text = lambda word, n: " ".join([word] * n)
    usual = [(i, "https://a.example/", f"<body><div class=a><p>{text('long', 60)}</div>") for i in range(40)]
    odd = {50: ([text("one", 149), text("two", 125)], "<div class=a><p>{}</div><div class=z><p>{}</div>"),
           51: (["By A. Writer", text("rare", 33)], "<div class=a><p>{}</div><div class=q><p>{}</div>"),
           52: (["x = 1 # set x", text("tip", 9), "so it is"], "<article><pre>x = 1 <span class='hljs-comment'># set x</span></pre>"
                "<p class='search-tips'>{1}<p>so <code class='token comment'>it</code> is</article>"),
           53: ([text("text", 30) + " end"], "<article><p><span class=ad>buy <span>this</span> now</span>{}"
                "<div class='comment-list'><p>a remark</div></article>")}
    rows = usual + [(i, "https://a.example/", "<body>" + page.format(*parts)) for i, (parts, page) in odd.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'h' AS _host", "1 AS host", "2 AS page")
    found = web_text.main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = {r.page_id: r for r in found.collect()}
    assert {i: texts[i].text.split("\n") for i in odd} == {i: parts for i, (parts, _) in odd.items()}
    assert texts[0].text == text("long", 60) and texts[0]._host == "h"
