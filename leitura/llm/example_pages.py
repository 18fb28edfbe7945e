"""Small example pages, made up to train the main-text classifier. Elements
marked ``data-main`` hold the main text; all else is page furniture."""

import random

EXAMPLE_PAGES = (
    """<html><head><title>Tide tables</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/sea">Sea</a></li>
    <li><a href="/log">Log</a></li></ul></nav><div class="ad">Buy a new compass today and save.</div><article data-main><h1>Tide tables</h1>
    <p>The harbour office has printed new tables for the winter. Skippers can pick them up at the desk by the pier until noon.</p>
    <p>Ask first.</p><p>Older tables are wrong by up to ten minutes, so please do not use them after the end of this month.</p></article>
    <footer>&copy; Harbour office. All rights reserved by the port.</footer></body></html>""",
    """<body><header><a href="/">The Village Paper</a><form>Search <input></form></header><main><h1 data-main>Bridge reopens</h1>
    <p data-main>After eight weeks of work the stone bridge is open again. Carts may cross one at a time, and only in daylight.</p>
    <p data-main>See the <a href="/map">map of detours</a> for lorries.</p><p data-main>No toll.</p>
    <section class="comments"><h2>Comments</h2><p>I crossed it this morning and it was lovely, thanks to everyone who helped to build it.</p>
    <p>Finally!</p></section></main><aside><h3>Most read</h3><ul><li><a href="/1">Mill for sale</a></li><li><a href="/2">Lost goat found</a></li></ul>
    </aside><footer><a href="/imprint">Imprint</a> Printed in the old school house, second floor, every Friday morning.</footer></body>""",
    """<body><div id="menu"><a href="/a">Bread</a> <a href="/b">Cakes</a> <a href="/c">Pies</a></div><div class="cookie-notice">
    We keep small files on your device to remember your choices. Read more about it in our policy.</div><div class="post" data-main>
    <h2>Rye bread</h2><p>Mix the flour with warm water and leave it alone until the next day. It should smell a little sour.</p>
    <ul><li>flour</li><li>water</li><li>salt</li></ul><blockquote>Patience is the best spice.</blockquote><p>Bake it hot for an hour.</p></div>
    <div class="sidebar"><p>Our shop is open from six to noon on weekdays and we deliver to the whole valley in winter.</p></div>
    <div class="newsletter">Get a recipe by mail every week.</div></body>""",
    """<body><table><tr><td><a href="/n">News</a></td><td><a href="/w">Weather</a></td></tr></table><div data-main><p>A plain old page without
    any marks can still hold a long story, and this one goes on for a good while before it comes to the point at last.</p><p>It has more than one
    long paragraph too, which tells it apart from the short lines of links above and the single line of small print below.</p></div>
    <p><a href="/top">Back to top</a></p><p><a href="/old">Older pages</a> | <a href="/new">Newer pages</a></p></body>""",
    """<body><nav><a href="/x">Start</a></nav><article><header>By a staff writer</header><h1 data-main>Snow</h1><p data-main>It snowed.</p>
    <p data-main>The pass is closed until the plough has been there twice, which may take the crew all of Sunday.</p>
    <div class="advert">Warm boots, half price, this week only at the store on the corner of the market square.</div>
    <p data-main>Trains run.</p></article><div class="related"><a href="/y">Last year's snow</a></div></body>""",
)


def assembled_pages(count: int = 150) -> tuple[str, ...]:
    """Pages put together from made-up blocks, the same ones each time. In an
    article a block of any length is main text. On pages without names, short
    lines beside links are furniture, while those among paragraphs, and headings
    over them, belong to the text."""
    pick = random.Random(5)

    def say(least: int, most: int) -> str:
        return " ".join(pick.choice(("tide", "stone", "boat", "calm", "winter")) for _ in range(pick.randint(least, most)))

    def links() -> str:
        return "".join(f"<div><a href=/>{say(1, 5)}</a></div>" for _ in range(pick.randint(1, 3)))

    def named() -> str:
        return f"<div class={pick.choice(('ad', 'comments', 'sidebar', 'cookie'))}><p>{say(1, 40)}</p></div>"

    def edge() -> str:
        """Links, also with a short line before or after them, or named furniture."""
        line = lambda: f"<div>{say(1, 6)}</div>"
        return "".join(pick.choice((links, named, lambda: line() + links(), lambda: links() + line()))() for _ in range(pick.randint(0, 3)))

    def text(article: bool) -> str:
        short, long = lambda: f"<p data-main>{say(1, 8)}</p>", lambda: f"<p data-main>{say(12, 80)}</p>"
        if article:
            return "".join(pick.choice((short, short, long, long, named, links))() for _ in range(pick.randint(1, 9)))
        middle = "".join(pick.choice((short, short, long))() for _ in range(pick.randint(0, 6)))
        return pick.choice(("", f"<h2 data-main>{say(1, 8)}</h2>")) + long() + pick.choice(("", middle + long()))

    pages = []
    for i in range(count):
        body = f"<article>{text(True)}</article>" if i % 2 else f"<div>{text(False)}</div>"
        pages.append(f"<body>{edge()}{body}{edge()}</body>")
    return tuple(pages)
