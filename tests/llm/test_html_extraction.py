import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from desklake.llm import html_extraction, queries
from tests.llm.samples import prose, table
from tests.support import assert_rows, get_data_dir, rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic layouts: with semantic tags, with descriptive class names, and with neither.
LAYOUTS = {
    "semantic": """<header><h1>{junk}</h1><nav>{menu}</nav></header><div>{junk}</div><main><article><h1>{title}</h1>
        {first}<aside>{junk}{menu}</aside><div class="ad-slot">{junk}</div>{rest}<footer>{junk}</footer></article>
        <section id="comments"><article><p>{comment}</p></article></section></main><footer>{junk}</footer>""",
    "named": """<div id="page" class="has-sidebar"><div class="cookieNotice"><p>{comment}</p></div><div id="menu">{menu}
        </div><div class="post"><h1>{title}</h1>{first}<form><label>{junk}</label><input></form>{rest}</div>
        <div class="comment-list"><p>{comment}</p></div><div class="sidebar"><p>{junk}</p></div></div>""",
    "opaque": """<div class="k1"><div>{menu}</div></div><div class="k2"><div class="k3"><h1>{title}</h1>{first}{rest}
        </div></div><div class="k4"><div>{menu}</div><div><div><p>{junk}</p></div></div></div>""",
    "sections": """<div>{menu}</div><div><div class="k5"><h1>{title}</h1>{first}</div><div class="k5">{rest}</div></div>
        <div class="k6"><div><b>{junk}</b><p>{comment}</p></div></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{menu}<tr><td>{junk}</table>""",
}


def make_page(rng: random.Random, layout: str) -> tuple[str, str]:
    title, *blocks = [
        prose(rng, length)
        for length in (rng.randint(1, 8), 60, 2, 45, rng.randint(1, 30))
    ]
    markup = [
        re.sub(
            r" (\w+) (\w+) ", r' <a href="/x?a>b">\1</a>\n <em>\2</em> ', block, count=1
        )
        for block in blocks
    ]
    body = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{markup[0]}</p>",
        rest=f"<h2>{markup[1]}</h2><p>{markup[2]}<p>{markup[3]}</p>",
        menu=f"<ul>{''.join(f'<li><a href=/>{word}</a>' for word in prose(rng, 6).split())}</ul>",
        junk=prose(rng, 9, "bb"),
        comment=prose(rng, 150, "bb"),
    )
    return (
        f"<html><head><title>{title}</title><script>x = '<p>'</script></head><body>{body}",
        "\n".join([title, *blocks]),
    )


def assert_extracts(spark, weights, cases):
    pages = table(
        spark, [(k, None, page) for k, (page, _) in enumerate(cases)], PAGE_SCHEMA
    )
    assert_rows(
        html_extraction.extract_main_text(pages, weights),
        [(k, None, text) for k, (_, text) in enumerate(cases)],
    )


@given(st.lists(st.integers(-9, 9), max_size=14))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[html_extraction.find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize("labels", ["given", "own marks", "none"])
def test_extracts_held_out_pages_for_every_layout(spark, labels):
    rng = random.Random(12)
    training, held_out = (
        [make_page(rng, layout) for layout in [*LAYOUTS] * 25] for _ in range(2)
    )
    labelled_df = table(
        spark,
        [*training, (None, "x"), ("x", None)] if labels != "none" else [],
        "html string, text string",
    )
    weights = html_extraction.fit_weights(
        html_extraction.auto_label_pages(labelled_df)
        if labels == "own marks"
        else labelled_df
    )
    assert bool(weights.counts) == (labels != "none")
    assert all(
        (weights.weight(feature) < 0) == (feature[1] == "tag")
        for feature in weights.counts
    )
    assert_extracts(spark, weights, held_out)


def test_training_labels_change_extracted_text(spark):
    page = "<div><p>{0}</p><p>{0}</p></div><dl><dt>a</dt><dd>b c</dd></dl>".format(
        "word " * 30
    )
    text = "\n".join([("word " * 30).strip()] * 2)
    assert_extracts(spark, html_extraction.TokenWeights(), [(page, text)])
    labelled_df = table(
        spark, [(page, f"{text}\na\nb c")] * 2000, "html string, text string"
    )
    assert_extracts(
        spark, html_extraction.fit_weights(labelled_df), [(page, f"{text}\na\nb c")]
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a>only a menu</a></nav>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            "<P>Caf&eacute; &#x1F600;&amp;lt;\t \n<B>b</B>old<!-- <p>no</p> -->!<BR>next",
            "Café 😀&lt; bold!\nnext",
        ),
        (
            "<article><p>a<span hidden>x</span> b</p></div></article><script>never closed <p>x",
            "a b",
        ),
        (
            "<form><main><p>all in a form</p></main></form><p title='cut",
            "all in a form",
        ),
        (
            "<div class='sidebar-left'><h2>Title</h2><p>and text</p></div>",
            "Title\nand text",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + "deep", "deep"),
        (
            "<article>" + "<p>many words</p>" * 50_000,
            "\n".join(["many words"] * 50_000),
        ),
    ]
    assert_extracts(spark, html_extraction.TokenWeights(), cases + cases[:5])
    assert_extracts(spark, html_extraction.TokenWeights(), [])


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page_id, url, page in rows(
        spark.read.parquet(f"{get_data_dir('sf0.01')}/pages.parquet")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, get_data_dir("sf0.01")), expected)
