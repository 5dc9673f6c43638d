"""Labelled page layouts from which the extraction model learns.

Each layout is put together from parts that pages commonly have.  The words are
invented; only the structure, the names of the parts and the amounts of text
matter.  A part of the pages uses invented names or none at all, and articles
may carry names of other parts, as in ``has-sidebar``, so that a model learns to
judge by structure as well.  Blocks of the article carry the attribute ``data-keep``.
"""

from __future__ import annotations

import random

KEEP = "data-keep"


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        #: How often this page replaces the usual names by invented ones.
        self.invented = self.random.choice([0.0, 0.1, 0.5, 1.0])

    def words(self, least: int, most: int) -> str:
        r = self.random
        words = ["".join(r.choice("aeioulnrstmd") for _ in range(r.randint(1, 9))) for _ in range(r.randint(least, most))]
        words = [w + (r.choice(".,") if r.random() < 0.15 else "") for w in words]
        return " ".join(words).capitalize() + r.choice(["", "."])

    def links(self, least: int, most: int) -> str:
        items = [f'<a href="/">{self.words(1, 3)}</a>' for _ in range(self.random.randint(least, most))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.random.random() < 0.7 else " ".join(items)

    def named(self, *names: str) -> str:
        """An opening tag for one of the given ``tag``, ``tag.class`` or ``tag#id`` names."""
        name = self.random.choice(names)
        for mark, attribute in ((".", "class"), ("#", "id")):
            if mark in name:
                tag, value = name.split(mark)
                if self.random.random() < self.invented:
                    value = self.invented_name()
                return f'{tag} {attribute}="{value}"' if value else tag
        if self.random.random() < 0.5 * self.invented:
            return self.random.choice(["div", "section"]) + f' class="{self.invented_name() or "x"}"'
        return name

    def invented_name(self) -> str:
        r = self.random
        return "".join(r.choice("abcdefghiklmnoprstuwz") for _ in range(r.choice([0, 3, 5, 8, 12])))

    def misleading(self, opening: str) -> str:
        """The opening tag, at times with further classes that name other parts of the page."""
        r = self.random
        if r.random() < 0.65:
            return opening
        parts = ("sidebar", "comments", "ads", "share", "social", "footer", "menu", "header", "newsletter", "related", "banner", "nav")
        forms = ("has-{}", "{}-enabled", "no-{}", "with-{}", "{}-left", "{}")
        more = " ".join(r.choice(forms).format(r.choice(parts)) for _ in range(r.randint(1, 3)))
        if 'class="' in opening:
            return opening.replace('class="', f'class="{more} ')
        return f'{opening} class="{more}"'

    def element(self, opening: str, inside: str, keep: bool = False) -> str:
        return f"<{opening}{' ' + KEEP if keep else ''}>{inside}</{opening.split()[0]}>"

    def maybe(self, share: float, part) -> str:
        return part() if self.random.random() < share else ""

    def advert(self) -> str:
        name = self.named("div.ad", "div.ads", "div.advert", "aside.promo", "div#banner-ad", "section.sponsored", "div.promoted")
        return self.element(name, self.random.choice([self.words(3, 25), f"<p>{self.words(5, 40)}</p>", self.links(1, 3)]))

    def notice(self) -> str:
        name = self.named("div.notice", "div.cookie-banner", "div#consent", "section.alert", "aside.disclaimer", "dialog.modal")
        return self.element(name, f"<p>{self.words(5, 40)}</p>" + self.maybe(0.5, lambda: f"<a>{self.words(1, 2)}</a>"))

    def menu(self) -> str:
        return self.element(self.named("nav", "div.menu", "div#nav", "nav.navbar", "div.breadcrumbs"), self.links(2, 12))

    def header(self) -> str:
        return self.element(self.named("header", "div#header", "div.masthead", "header.banner"), f"<h2>{self.words(1, 5)}</h2>" + self.maybe(0.5, lambda: f"<p>{self.words(2, 10)}</p>") + self.maybe(0.4, self.menu))

    def footer(self) -> str:
        return self.element(self.named("footer", "div#footer", "div.footer", "footer.copyright", "div"), self.rights() + self.random.choice([self.words(2, 20), f"<p>{self.words(3, 30)}</p>", ""]) + self.maybe(0.5, lambda: self.links(1, 8)))

    def rights(self) -> str:
        r = self.random
        return r.choice(["", f"&copy; {r.randint(1990, 2030)} ", f"Copyright {self.words(1, 4)} ", f"{self.words(1, 3)} All rights reserved. "])

    def form(self) -> str:
        return self.element(self.named("form", "form.search", "div.newsletter", "form#login", "div.subscribe"), f"<p>{self.words(2, 15)}</p><label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>")

    def sidebar(self) -> str:
        parts = [self.element(self.named("div", "section.widget", "div.related"), f"<h3>{self.words(1, 4)}</h3>" + self.random.choice([self.links(2, 8), f"<p>{self.words(5, 60)}</p>"])) for _ in range(self.random.randint(1, 4))]
        return self.element(self.named("aside", "div.sidebar", "div#sidebar", "aside.related", "div.recommended"), "".join(parts))

    def comments(self) -> str:
        names = ("div.comment", "li.comment", "div", "article.comment", "div.reply")
        parts = [
            self.element(self.named(*names), f"<h4>{self.words(1, 2)}</h4><p>{self.words(3, 80)}</p>")
            for _ in range(self.random.randint(1, 8))
        ]
        return self.element(self.named("section#comments", "div.comments", "ol.replies", "div#discussion", "div#disqus_thread", "div.responses"), "".join(parts))

    def share(self) -> str:
        return self.element(self.named("div.share", "ul.social", "div.sharing"), self.links(2, 5))

    def paragraph(self) -> str:
        r = self.random.random()
        if r < 0.08:
            return self.element(self.random.choice(["h2", "h3"]), self.words(1, 10), True)
        if r < 0.12:
            return self.element("ul", "".join(self.element("li", self.words(1, 25), True) for _ in range(self.random.randint(2, 6))), True)
        if r < 0.15:
            return self.element("blockquote", self.element("p", self.words(3, 50), True), True)
        text = self.words(1, 6) if r < 0.35 else self.words(5, 150)
        if self.random.random() < 0.1:
            text += f' <a href="/">{self.words(1, 4)}</a> {self.words(1, 20)}'
        return self.element("p", text, True)

    def title(self) -> str:
        """The heading, at times in a header of the article's own."""
        heading = self.element("h1", self.words(1, 14), True)
        if self.random.random() < 0.75:
            return heading
        return self.element(self.named("header", "header", "div.title", "header.entry-header"), heading + self.maybe(0.4, lambda: self.element("p", self.words(2, 20), True)), True)

    def article(self) -> str:
        parts = [self.paragraph() for _ in range(self.random.choice([1, 2, 3, 5, 8, 12, 20, 40]))]
        for part, share in ((self.advert, 0.25), (self.share, 0.2), (self.form, 0.15), (self.notice, 0.1), (self.sidebar, 0.1)):
            if self.random.random() < share:
                parts.insert(self.random.randint(0, len(parts)), part())
        parts.insert(0, self.maybe(0.85, self.title))
        parts.append(self.maybe(0.15, self.comments))
        name = self.named("article", "article", "article", "main", "div.content", "div#content", "div.post", "section.story", "div.entry", "article.post", "div.article-body", "div")
        text = self.element(self.misleading(name), "".join(parts), True)
        return self.element(self.named("main", "div#main", "div", "section"), text, True) if self.random.random() < 0.3 else text

    def page(self) -> str:
        middle = [self.maybe(0.4, self.advert), self.article(), self.maybe(0.3, self.comments), self.maybe(0.4, self.sidebar), self.maybe(0.2, self.form)]
        if self.random.random() < 0.3:
            middle = [self.element(self.misleading(self.named("div#page", "div.container", "div.wrapper")), "".join(middle), True)]
        top = [self.maybe(0.3, self.notice), self.maybe(0.5, self.header), self.maybe(0.8, self.menu)]
        return "<html><" + self.misleading("body") + f" {KEEP}>" + "".join([*top, *middle, self.maybe(0.9, self.footer)]) + "</body></html>"


def labelled_pages(count: int, seed: int) -> list[str]:
    return [_Writer(seed * 1_000_003 + k).page() for k in range(count)]
