"""Test main text extraction on synthetic layouts, and max subarray against brute force."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hitloom.llm.main_text import (
    PRIOR_WEIGHTS,
    TokenScorer,
    find_max_subarray,
    extract_main_text,
    fit_token_scores,
    label_by_markup,
)
from hitloom.llm.markup import iter_text_blocks, tokenize_html
from hitloom.llm.queries import page_texts
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import frame, values

TITLE = generate_text("t", 5)
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
LAST = "End."
ARTICLE = "\n".join([TITLE, FIRST, SECOND, LAST])
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{LAST}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(6))
    + "</ul>"
)
NOTE = generate_text("note", 14)
COMMENTS_HTML = "".join(
    f"<div><div><a href=u>ann</a></div><p>{generate_text(n, 35)}</p></div>"
    for n in range(8)
)
HTML_FRAGMENTS = (
    "<p> </p> <a> </a> <li> <td> <tr> <h1> <nav> <article> </div> <div> < > w".split()
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{BODY}
        <footer>{NOTE}</footer></article><section id="comments">{COMMENTS_HTML}</section></main>
        <aside><p>{generate_text("side", 300)}</p></aside><footer>{NOTE}</footer>""",
    "named divs": f"""<div id="cookieNotice"><p>{NOTE}</p></div><div class="wrap has-sidebar">
        <div class="entry-content">{BODY}</div><div class="sidebar"><p>{NOTE}</p></div></div>""",
    "opaque divs": f"""<div class=a>{LINKS_HTML}</div><div class=b>{NOTE}</div><div class=c>{BODY}</div>
        <div class=d>{COMMENTS_HTML}</div><div class=e><p>{NOTE}</p></div>""",
    "div paragraphs": f"""<div>{LINKS_HTML}</div><div><h1>{TITLE}</h1><div>{FIRST}</div>
        <div>{SECOND}</div><div>{LAST}</div></div><div>{NOTE}</div>""",
    "table": f"""<table><tr><td>{LINKS_HTML}<td><h2>{TITLE}</h2>{FIRST}<br><br>{SECOND}<br>{LAST}
        <tr><td>{NOTE}</table>""",
    "title above the body": f"""<div>{LINKS_HTML}</div><div><h1>{TITLE}</h1><div><p>{FIRST}<p>{SECOND}
        <p>{LAST}</div></div><div>{NOTE}</div>""",
    "sections": f"""<article><header><h1>{TITLE}</h1></header><section><p>{FIRST}</p></section>
        <section><p>{SECOND}</p><ul><li>{LAST}</ul></section></article>""",
    "insets": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><div class="ad-slot">{NOTE}</div>
        <p>{SECOND}<script>if (a<b) write("</p>")</script></p><p hidden>{NOTE}</p>
        <form><label>{NOTE}</label><input><button>Go</button></form><p>{LAST}</p></article>""",
    "nested articles": f"""<article>{BODY}<section><article><p>{generate_text("reply", 200)}</p></article>
        <article><p>{NOTE}</p></article></section></article>""",
    "text in parts": f"""<div><div class=t><h2>{TITLE}</h2><p>{FIRST}</p></div><div class=t>
        <p>{SECOND}</p><p>{LAST}</p></div><div class=u><p>{generate_text("remark", 50)}</p></div></div>""",
    "teaser": f"<div>{BODY}</div><div><div><article><p>{NOTE}</p></article></div></div>",
    "page in a form": f"<FORM><DIV>{LINKS_HTML}</DIV><DIV>{BODY}</DIV></FORM>",
    "flat": f"{LINKS_HTML}{BODY}{LINKS_HTML}",
    "chapters named like furniture": f"""<article><h1>{TITLE}</h1><section id="discussion">
        <p>{FIRST}</p></section><section id="side-effects"><p>{SECOND}</p></section>
        <div id="binary-search">{LAST}</div></article>""",
    "comment in code": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p>
        <pre><code><span class="token comment">{SECOND}</span></code></pre><p>{LAST}</article>""",
    "body that may be shared": f"""<div><h1>{TITLE}</h1><div class="article-body share-enabled">
        <p>{FIRST}<p>{SECOND}<p>{LAST}</div></div><div class="share">{NOTE}</div>""",
}


def pages(spark, html_pages):
    rows = (
        {"page_id": n, "url": f"/{n}", "html": page}
        for n, page in enumerate(html_pages)
    )
    return frame(spark, "page_id long, url string, html string", rows).coalesce(2)


def texts(pages_df, scores):
    return [
        text
        for _, text in values(extract_main_text(pages_df, scores), "page_id", "text")
    ]


@pytest.fixture(scope="module", params=["learned", "prior"])
def scores(request, spark, sample):
    train_df = spark.read.parquet(f"{sample}/pages.parquet")
    return fit_token_scores(
        label_by_markup(train_df if request.param == "learned" else train_df.limit(0))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(numbers):
    sums = (sum(numbers[i:j]) for j in range(len(numbers) + 1) for i in range(j + 1))
    assert sum(numbers[find_max_subarray(numbers)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -5, 1, 1]) == slice(0, 1)


def test_words_score_positive_and_tags_negative(scores):
    for token in tokenize_html("".join(LAYOUTS.values())):
        assert (
            not token.size
            or TokenScorer(scores).score(token) * (1 if token.text else -1) > 0
        )


def test_max_subarray_disambiguates_tokens_with_identical_features(scores):
    continuation = generate_text("sequel", 300)
    scorer = TokenScorer(scores)
    page = f"<div>{BODY}</div><div><p>{continuation}</p></div><div><p>{NOTE}</p></div>"
    features = {token.text: token.features for token in tokenize_html(page)}
    assert features[continuation] == features[NOTE]
    assert scorer.main_text(page) == f"{ARTICLE}\n{continuation}"
    assert (
        scorer.main_text(page.replace("</div><div>", f"</div>{LINKS_HTML * 3}<div>"))
        == ARTICLE
    )


def test_training_learns_new_class_names_and_overrides_priors(spark):
    page = f"""<div><h1>{TITLE}</h1><p>{FIRST}</p><div class="reklame"><p>{NOTE}</p></div>
        <div class="promo"><p>{SECOND}</p></div><p>{LAST}</p></div>"""
    rows = [{"html": page, "content": ARTICLE}] * 1000
    fitted_scores = fit_token_scores(frame(spark, "html string, content string", rows))
    assert TokenScorer(fitted_scores).main_text(page) == ARTICLE
    assert TokenScorer(PRIOR_WEIGHTS).main_text(page) == ARTICLE.replace(SECOND, NOTE)


def test_extracts_article_from_every_layout(spark, scores):
    html_pages = (
        f"<html><head><title>Tab</title><body>{page}" for page in LAYOUTS.values()
    )
    actual = dict(zip(LAYOUTS, texts(pages(spark, html_pages), scores), strict=True))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE)


def test_labels_only_pages_with_main_text_in_article_tag(spark):
    html_pages = [LAYOUTS[name] for name in ("teaser", "flat", "nested articles")]
    assert values(label_by_markup(pages(spark, html_pages)), "html", "content") == [
        (html_pages[2], ARTICLE)
    ]


def test_training_labels_shift_content_boundary(spark):
    page = f"<div>{BODY}</div><div><p>{NOTE}</p></div>"
    weights = []
    for content in (ARTICLE, f"{ARTICLE}\n{NOTE}"):
        rows = [{"html": page, "content": content}] * 200 + [
            {"html": None},
            {"html": page},
        ]
        scores = fit_token_scores(frame(spark, "html string, content string", rows))
        assert texts(pages(spark, [page]), scores) == [content]
        weights.append(scores["PROSE_WORDS away from title"])
    assert weights[0] < weights[1]


def test_handles_edge_case_pages(spark, scores):
    paragraphs = [generate_text(n, 20) for n in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><footer>{NOTE}</footer>": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<p>a&amp;b &lt;p&gt; &#233;&nbsp;\n c<b>d</b>e <a title='>'>f</a>": "a&b <p> é cde f",
        "<p>kept<!-- <p>hidden --> here<p>cut off<a href='x": "kept here\ncut off",
        "<div>" * 20_000 + "deep": "deep",
        "<" * 50_000: "<" * 50_000,
        "&#" + "9" * 5000 + ";": "\ufffd",
        "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    pages_df = with_clashing_columns(pages(spark, cases)).withColumn(
        "text", lit("other")
    )
    assert texts(pages_df, scores) == list(cases.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, scores):
    pages_df = frame(
        spark, "page_id long, url string, html string", [{"html": "<p>twice"}] * 2
    )
    assert (
        values(extract_main_text(pages_df, scores), "page_id", "url", "text")
        == [(None, None, "twice")] * 2
    )
    assert extract_main_text(pages_df.limit(0), scores).count() == 0


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tokenizer_handles_malformed_html(fragments):
    tokens = tokenize_html("".join(fragments))
    assert all(token.features[0][0] in PRIOR_WEIGHTS for token in tokens)
    assert all(text for _, text in iter_text_blocks(tokens))


def test_query_returns_article_tag_text(spark, sample):
    def extract_article(page: str) -> str:
        inner_html = re.search(r"<article>(.*?)(</article>|\Z)", page, re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block)
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    html_pages = (
        pq.read_table(f"{sample}/pages.parquet").sort_by("page_id")["html"].to_pylist()
    )
    actual = values(page_texts(spark, sample), "page_id", "text", "n_chars")
    assert [row[1:] for row in actual] == [
        (text, len(text)) for text in map(extract_article, html_pages)
    ]
