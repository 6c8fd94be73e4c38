from tally.llm.labelled_pages import labelled_pages
from tally.llm.page_text import Page, TextModel, main_text

# Made-up pages with layouts and names that the training pages lack or mix differently.
PAGES = {
    '<body><div id="wrapper"><div class="site-header"><h2>Daily</h2></div><div class="hentry"><h1>Title</h1>'
    "<p>One &lt; two<b>bo</b>ld &amp; &eacute;.<p>Short.</div><div class='right-rail'><p>Sign up today.</p></div>"
    '<section id="comments"><h3>2 comments</h3><div><p>I disagree with all of this.</p></div></section></div>':
        "Title One < twobold & é. Short.",
    '<main><p>Just\n\n text</p><div class="cookie-banner">We use cookies</div><p>More<br>text</p><form><p>Mail</p></form>'
    '<script>var a = "</p>";</script><!-- <p>no</p> --><ol class="commentlist"><li>Bad</li></ol></main>': "Just text More text",
    '<nav><a href="/">Home</a></nav><article><p>Cut off in the midd': "Cut off in the midd",
    "<article><p>a < b</p><p>Cut tag</p><p clas": "a < b Cut tag",
    '<article><p>One <svg class="i"/> two <span class="ad">Buy <span>this</span> now</span>and '
    '<span class="term">three</span>.</p><p>Four <svg><text>no</text></svg>five.</p></article>': "One two and three. Four five.",
    "": "", None: "", "plain": "plain", "<p>": "",
}


def test_text_of_unseen_layouts(spark):
    rows = [(i, html, "old", 1) for i, html in enumerate(PAGES)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, html string, text string, x int")).collect()}
    assert got == {i: text for i, text in enumerate(PAGES.values())}
    assert main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_held_out_labelled_pages():
    pages = labelled_pages()
    right = total = 0
    for fold in range(4):
        model = TextModel([p for i, p in enumerate(pages) if i % 4 != fold])
        for source in pages[fold::4]:
            page = Page(source)
            shares, states = model.shares(page), []
            for node, mark in enumerate(page.marks):
                states.append(states[page.parents[node]] if node and mark is None else mark != "no")
            right += sum((s >= 0.5) == state for s, state in zip(shares, states))
            total += len(states)
    assert right >= 0.9 * total


def test_deep_and_long_pages():
    model = TextModel(labelled_pages())
    assert model.extract("<div>" * 20_000 + "<p>deep") == "deep"
    assert model.extract("<article>" + "<p>word</p>" * 30_000) == " ".join(["word"] * 30_000)
