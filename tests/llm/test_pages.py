"""Page extraction: exact inference, held-out labelled pages, and odd markup. Pages are made up."""

import itertools
import time

import numpy as np
import pytest

from particula.llm.page_samples import LAYOUTS, labelled_pages
from particula.llm.pages import FEATURES, Forest, fit_content_model, main_text, marginals, parse_page


@pytest.fixture(scope="module")
def content_model():
    return fit_content_model(labelled_pages())


def test_marginals_equal_enumeration():
    trees = [parse_page("<div class=ad><p>a<p>b</div><article><h1>c</h1><ul><li>d<li>e</ul></article>"), parse_page("x")]
    rng = np.random.default_rng(1)
    weights, pairs = rng.standard_normal(len(FEATURES)), rng.standard_normal((2, 2))
    found, start = marginals(Forest.of(trees), weights, pairs)[0], 0
    for tree in trees:
        n, total, main = len(tree.parents), 0.0, np.zeros(len(tree.parents))
        for states in itertools.product((0, 1), repeat=n):
            energy = sum(s * weights[f].sum() for s, f in zip(states, tree.features, strict=True))
            energy += sum(pairs[states[p], s] for s, p in zip(states, tree.parents, strict=True) if p >= 0)
            total += np.exp(energy)
            main += np.exp(energy) * np.array(states)
        assert np.allclose(found[start : start + n], main / total)
        start += n


def test_layouts_kept_out_of_training():
    right = every = 0
    pages = labelled_pages(4)
    for k in range(len(LAYOUTS)):
        model = fit_content_model([p for i, p in enumerate(pages) if i % len(LAYOUTS) != k])
        tree = parse_page(pages[k])
        main = marginals(Forest.of([tree]), *model)[0] > 0.5
        right += sum(main[node] == max(tree.marks[node], 0) for node, _ in tree.texts)
        every += len(tree.texts)
    assert right / every > 0.85


def test_text_of_pages(spark):
    pages = {
        None: "", "": "", "<": "", "<article><p>a &lt;b&gt; &amp;amp; &eacute;\n\t c<br>d</article>": "a <b> &amp; é c d",
        "<nav><a href=/>Home</a></nav><article><h1>T<!-- x --></h1><p><b>One<p>Two <a href='>'>link</a>.<script>p('</p>')</script> 1 < 2</article><footer>Z</footer>": "T\n\nOne\n\nTwo link. 1 < 2",
        "<head><title>no</title><article><p>" + "word " * 50_000: " ".join(["word"] * 50_000),
        "<article><p>open <div class='ad'>buy</div><p>more <!-- never closed": "open\n\nmore",
        "<div " * 3000 + "'": None,
    }
    rows = [(i, h, "t") for i, h in enumerate(pages)]
    found = {r.page_id: r.found for r in spark.createDataFrame(rows, "page_id long, html string, text string").select("page_id", main_text("html").alias("found")).collect()}
    for i, (html, text) in enumerate(pages.items()):
        assert text is None or found[i] == text, html


def test_formulas_self_closing_drawings_and_foreign_marks(spark):
    pages = {
        "<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.<p>Next": "So x=2 holds.\n\nNext",
        "<article><p>One <svg class='a>b' width=\"5\"/>two<p>Three <svg><path d='M0'/><text>no</text></svg>four": "One two\n\nThree four",
        "<article data-main='app'><p>One<div data-main=''><p>Two</div></article>": "One\n\nTwo",
    }
    found = spark.createDataFrame([(h,) for h in pages], "html string").select("html", main_text("html").alias("found")).collect()
    assert {r.html: r.found for r in found} == pages


@pytest.mark.parametrize("part", [
    "<form><p>Your address<button>Send</button></form>", "<div class='newsletter'><p>Get our letters every week</div>", "<aside><p>See also this</aside>",
    "<section class='comments'><h3>Comments</h3><p>I agree with all of this, thank you for it.</section>", "<div class='sidebar'><p>Other things</div>",
    "<div class='advert'><p>Buy one now and get another one for nothing</div>", "<footer><p>All rights reserved</footer>", "<nav><a href='/'>Home</a></nav>",
    "<div class='cookie-notice'>We use cookies</div>",
])
@pytest.mark.parametrize("around", ["article", "div class='content'", "main"])
def test_foreign_parts_inside_the_article(content_model, around, part):
    page = f"<{around}><h1>A title</h1><p>The first paragraph says something.</p>{part}<p>The second one goes on.</p></{around.split()[0]}>"
    tree = parse_page(page)
    main = marginals(Forest.of([tree]), *content_model)[0] > 0.5
    assert [text for node, text in tree.texts if main[node]] == ["A title", "The first paragraph says something.", "The second one goes on."]


@pytest.mark.parametrize("piece", ["<div x", "<div>", "<li>", "</p", "</p>", "<a \"", "\"<a\" ", "<div></p><li></li>", "<!-", "<script", "&#"])
def test_broken_pages_take_time_in_proportion(content_model, piece):
    start = time.monotonic()
    tree = parse_page(piece * (1_000_000 // len(piece)))
    marginals(Forest.of([tree]), *content_model)
    assert time.monotonic() - start < 15
