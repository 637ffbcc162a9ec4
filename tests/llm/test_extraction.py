import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from churnspan.llm import jobs
from churnspan.llm.extraction import Extractor, find_max_subarray
from churnspan.llm.markup import FURNITURE, LINK_WORD, WORD
from tests.llm.corpus_data import make_words
from tests.support import collect_records, read_stored_rows

# All pages in this module are synthetic.
LINK_LIST_HTML = (
    "<div><ul>"
    + "".join(f'<li><a href="/{n}">link {n}</a></li>' for n in range(8))
    + "</ul></div>"
)


def make_sentence(seed, count=40):
    return " ".join(make_words(seed, count))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    start, end, total = find_max_subarray(scores)
    subarray_sums = [
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    ]
    assert total == sum(scores[start:end]) == max(subarray_sums)


def test_extracts_full_tagged_article_without_boilerplate():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><script>var t = "</p><article>";</script></head>
    <body class="has-sidebar"><form><header>Site name</header><div class="cookieNotice">{make_sentence(1)}</div>
    <article><p>A teaser</p></article>
    <main><ARTICLE class="tag-cookies" title="a > b"><h1>Fish &amp; chips&#33;</h1><!-- <p>hidden</p> -->
    <p>One   <b>bo</b>ld\n word,<br>1 < 2<span class="ad">buy</span> and <a href=x>a link</a>.
    <div id="ad-slot"><div>{make_sentence(2)}</div>more</div><p class="notice">Paywall<p>{make_sentence(3)}
    <style>p {{}}</style><table><tr><td>a<td>b</table><ul><li>end</ul><p hidden>never</p>
    <section class="comments"><article>{make_sentence(4, 300)}</article></section></ARTICLE></main>
    <div><p>{make_sentence(5)}</p></div><aside>{make_sentence(6)}</aside><footer>&copy; Site</footer></form>"""
    expected_blocks = [
        "Fish & chips!",
        "One bold word, 1 < 2 and a link.",
        make_sentence(3),
        "a",
        "b",
        "end",
    ]
    assert Extractor().read(page) == "\n\n".join(expected_blocks)


def test_falls_back_to_scoring_for_untagged_articles():
    body = f"<div class=text-with-sidebar><h1>A title</h1><p>{make_sentence(1)}</p><p>Short.</p><p>{make_sentence(2)}</p></div>"
    page = f"<div>Welcome to our site</div>{LINK_LIST_HTML}{body}{LINK_LIST_HTML}<div>Some small print here</div>"
    assert Extractor().read(page) == "\n\n".join(
        ["A title", make_sentence(1), "Short.", make_sentence(2)]
    )
    assert Extractor().read(LINK_LIST_HTML) == ""
    assert (
        Extractor().read(f"<div>first one</div>{LINK_LIST_HTML}<div>second one</div>")
        == "first one"
    )


def test_fitting_on_labelled_pages_changes_extracted_text(spark):
    table = "<table>" + "<tr><td>cell</td></tr>" * 5 + "</table>"
    labelled = [
        (
            n,
            f"<nav>x</nav>{LINK_LIST_HTML}<article><p>{make_sentence(n)}</p>{table}</article>",
        )
        for n in range(200)
    ]
    model = Extractor.fit(
        spark.createDataFrame(labelled, "page_id long, html string"), max_pages=150
    )
    assert all(
        (weight > 0) == (feature in (WORD, LINK_WORD))
        for feature, weight in model.weights.items()
    )
    assert (
        max(model.weights["li"], model.weights[FURNITURE])
        < -3
        < -0.2
        < model.weights["td"]
    )
    unlabelled = f"{LINK_LIST_HTML}<p>{make_sentence(1)}</p>{table}"
    assert (
        Extractor().read(unlabelled).count("cell"),
        model.read(unlabelled).count("cell"),
    ) == (0, 5)


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script ", "<div>", "</b>", "<article>x", "&#"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    Extractor().read(piece * 50_000)
    assert time.process_time() - start_time < 3


def test_handles_edge_case_rows(spark):
    long_text = make_sentence(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "bare text"),
        (4, "<p>twice"),
        (4, "<p>twice"),
        (5, f"<main>{long_text}</main>"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "0 AS text", "0 AS page_id_twin"
    )
    texts_df = pages_df.select(Extractor.fit(pages_df).main_text(col("html")))
    assert [text for text, in texts_df.collect()] == [
        "",
        "",
        "bare text",
        "twice",
        "twice",
        long_text,
    ]
    assert Extractor.fit(pages_df.limit(0)).weights == pytest.approx(
        Extractor().weights
    )
    assert pages_df.limit(0).select(Extractor().main_text(col("html"))).collect() == []


def test_job_extracts_every_article_and_model_generalises_to_untagged_pages(
    spark, small_dir
):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = read_stored_rows(small_dir, "pages")
    expected = {
        row["page_id"]: (
            row["url"],
            extract_article(row["html"]),
            len(extract_article(row["html"])),
        )
        for row in pages
    }
    assert {
        row.pop("page_id"): tuple(row.values())
        for row in collect_records(jobs.page_texts(spark, small_dir))
    } == expected

    model = Extractor.fit(
        spark.read.parquet(f"{small_dir}/pages.parquet").filter("page_id % 2 = 0")
    )
    holdout = [row["html"] for row in pages if row["page_id"] % 2]
    assert sum(
        model.read(page.replace("article>", "div>")) == extract_article(page)
        for page in holdout
    ) >= 0.95 * len(holdout)
