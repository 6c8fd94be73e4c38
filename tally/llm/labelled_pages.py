"""Labelled web pages that the page-text model is trained on.

The pages are made up. ``data-main`` says whether an element belongs to the
main text; elements inside inherit it. Layouts use the tags and class names
that public sites commonly use, each name with texts of several lengths.
"""

from __future__ import annotations

SHORT = "Read more here."
SENTENCE = "The council met on Tuesday and agreed to repair the old bridge before winter."
LONG = " ".join([SENTENCE, "Work starts in March, and traffic will use the ferry until the summer."] * 3)

#: Class or id names around the main text, and around everything else.
MAIN_NAMES = (
    "article content entry post story main body text page section post-content entry-content article-body "
    "story-text main-content blog-post paragraph lead intro chapter"
).split()
#: Names of boxes that only arrange a page; they hold main text and other parts alike.
LAYOUT_NAMES = "wrapper container row col column left center inner outer site grid layout root app wrap block".split()
OTHER_NAMES = (
    "nav menu navbar navigation breadcrumb breadcrumbs header masthead topbar footer colophon copyright sidebar aside rail "
    "widget related recommended popular trending share social follow ad ads advert advertisement adbox banner promo "
    "promotion sponsor sponsored cookie cookies consent gdpr notice alert warning popup modal overlay newsletter "
    "subscribe signup login register search form comment comments comment-list respond reply replies discussion "
    "disqus feedback tags pagination pager toolbar skip disclaimer legal teaser paywall rating reviews"
).split()


def _around(kind: str, inner: str, name: str, tag: str = "div") -> str:
    return f'<{tag} {kind}="{name}" data-main="no">{inner}</{tag}>'


def labelled_pages() -> list[str]:
    """Two pages per name outside the main text, cycling through main-text names and layouts."""
    pages = []
    links = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>World</a></li><li><a href='/c'>Sport</a></li></ul>"
    for i, other in enumerate(OTHER_NAMES * 2):
        main = MAIN_NAMES[i % len(MAIN_NAMES)]
        text = f"<h1>Bridge repairs</h1><p>{LONG}</p><p>{SHORT}</p><h2>Plans</h2><p>{SENTENCE}</p>"
        text += f"<blockquote><p>{SENTENCE}</p></blockquote><ul><li>{SHORT}</li><li>{SENTENCE}</li></ul>" if i % 3 == 0 else ""
        text += f"<table><tr><td>{SHORT}</td><td>12</td></tr></table><pre>{SHORT}</pre>" if i % 5 == 0 else ""
        text += f"<figure><figcaption>{SENTENCE}</figcaption></figure><section><p>{LONG}</p></section>" if i % 4 == 0 else ""
        text += f"<h3>Costs</h3><p>{SENTENCE}</p>" if i % 2 == 0 else ""
        tag = ["div", "section", "div", "ul"][i % 4]
        item = "li" if tag == "ul" else "p"
        box = _around("class" if i % 2 else "id", f"<{item}>{[SHORT, SENTENCE, LONG][i % 3]}</{item}>", other, tag)
        box += _around("class", f"<h{i % 3 + 1}>{SHORT}</h{i % 3 + 1}><div><p>{SENTENCE}</p></div>", other, ["section", "div"][i % 2])
        plain = _around("class", [SENTENCE, SHORT, LONG][i % 3], other)
        inside = text[: text.index("<h2>")] + plain + text[text.index("<h2>"):] if i % 2 else text
        article = [
            f'<article data-main="yes">{inside}</article>',
            f'<div class="{main}" data-main="yes">{inside}</div>',
            f'<main data-main="yes"><div id="{main}">{inside}</div></main>',
        ][i % 3]
        layout = [LAYOUT_NAMES[(i + k) % len(LAYOUT_NAMES)] for k in range(4)]
        article = f'<div class="{layout[0]}"><div class="{layout[1]}">{article}</div></div>'
        pages.append(
            f'<html><body data-main="yes"><div id="{layout[2]}"><div class="{layout[3]}">'
            + f'<header data-main="no"><h{i % 2 + 1}>{SHORT}</h{i % 2 + 1}><p>{SHORT}</p></header><nav data-main="no">{links}</nav>'
            + (box + article if i % 2 else article + box)
            + f'<aside data-main="no"><h3>More</h3><p>{SENTENCE}</p>{links}</aside>'
            + f'<form data-main="no"><label>Name</label><button>Send</button><select><option>{SHORT}</option></select></form>'
            + f'<footer data-main="no"><p>{[SENTENCE, SHORT][i % 2]}</p></footer></div></div></body></html>'
        )
    return pages
