import itertools
import random
import time

import pytest

from cnpguard.llm.main_text import extract_main_text, main_text, minimum_cut, page_texts
from tests.conftest import data_root

# Made-up pages.
PROSE = "The river rose in the night, and by morning the lower fields were under water."
MORE = "Farmers moved their cattle to the hills and waited there for the rain to end."


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("body, text", [
    (f"<nav><a href=/>Home</a></nav><article><h1>Flood</h1><p>{PROSE}<br>Yes.<p>&copy; &amp;\n  so</p></article><footer>Me</footer>",
     f"Flood\n{PROSE} Yes.\n© & so"),
    (f"<header><h2>Daily</h2></header><article><header><h1>Flood</h1></header><p>{PROSE}</p><aside>Buy</aside>"
     f"<div class=ad>{MORE}</div><p>Short.</p><section id=comments><article><p>{MORE}</p></article></section></article>",
     f"Flood\n{PROSE}\nShort."),
    (f"<form id=page><div class='has-sidebar'><main><p>{PROSE}</p><script>var a='</p><p>no';</script></main></div>"
     f"<input><button>Go</button><div class=cookie-notice>{MORE}</div></form>", PROSE),
    (f"<ul><li><a href=1>One</a><li><a href=2>Two</a></ul><div><h2>Flood</h2><p>{PROSE}</p><p>Short.</p><p>{MORE}</p></div>"
     "<div><a href=3>Imprint</a></div>", f"Flood\n{PROSE}\nShort.\n{MORE}"),
    (f"<article><table><tr><td>a<td>b<tr><td>{PROSE}</table><ul><li>x<ul><li>y</ul><li>z</ul></article>", f"a\nb\n{PROSE}\nx\ny\nz"),
    ("<nav>Home</nav>", ""), ("", ""),
])
def test_content_is_kept_and_boilerplate_is_not(body, text):
    assert main_text(page(body)) == text
    assert main_text(page(body) + "<!-- never ended ") == text


def test_cut_has_the_least_cost():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 8)
        gains = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        ties = [(a, b, rng.randint(1, 4)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(content, gains=gains, ties=ties):
            return sum(t if own else s for own, (s, t) in zip(content, gains)) + sum(c for a, b, c in ties if content[a] != content[b])

        assert cost(minimum_cut(gains, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_articles_of_a_table_are_found_whole(spark):
    rows = page_texts(spark, f"{data_root()}/sf0.01").collect()
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{data_root()}/sf0.01/pages.parquet").collect()}
    assert {r["page_id"] for r in rows} == set(pages)
    for r in rows:
        inner = pages[r["page_id"]].split("<article>")[1].split("</article>")[0]
        assert "".join(r["text"].split()) == "".join(main_text(f"<article>{inner}</article>").split())
        assert r["n_chars"] == len(r["text"]) and "<" not in r["text"]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "no tags at all", None), (2, "<b>" * 3000 + "<p>" * 3000, "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = extract_main_text(df, keep=["page_id", "text"]).select("page.*", F_text := "n_chars").collect()
    assert [r[F_text] for r in out][:2] == [0, 0] and len(out) == 4
    assert extract_main_text(df.where("page_id = 5"), keep=["page_id"]).count() == 0


def test_very_long_page_takes_time_in_proportion():
    start = time.monotonic()
    text = main_text(page("<div>" + f"<p>{PROSE}</p><p><a href=x>More</a></p>" * 20_000 + "</div>"))
    assert text.count(PROSE) == 20_000
    assert time.monotonic() - start < 30
