"""Generate labelled training pages by rendering corpus text in random layouts with known main text.

Articles, comments, teasers and adverts all sample the same text, so a labeller cannot separate them by topic or
language. Regions are marked with semantic HTML5 elements, with descriptive class names or not at all, so the
labeller learns to use these hints when present and to fall back on page structure otherwise.
"""

from collections.abc import Callable, Sequence
from functools import partial
from html import escape
from random import Random

# The tags and the class, id and role names that sites commonly use for each page region.
REGIONS = {
    "frame": (
        "div main section",
        "page wrapper wrap container site layout row col main content main-and-sidebar",
    ),
    "article": (
        "article article main",
        "article post entry story content main main-content post-body blog-post",
    ),
    "title": ("div", "title headline entry-title post-title"),
    "text": (
        "div section",
        "entry-content article-body post-content text body story-text prose section lead",
    ),
    "header": (
        "header",
        "header masthead site-header top topbar branding banner logo head",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumb crumbs pagination pager links tags toolbar",
    ),
    "notice": (
        "div dialog aside",
        "cookie-banner cookies consent notice gdpr alert dialog popup modal disclaimer",
    ),
    "advert": (
        "div aside",
        "ad ad ads advert advertisement ad-slot sponsored sponsor promo banner adbox",
    ),
    "sidebar": (
        "aside",
        "sidebar sidebar side widget rail aside complementary secondary popular trending",
    ),
    "teasers": (
        "aside section",
        "related related-posts recommended more read-more teasers share social",
    ),
    "comments": (
        "section div",
        "comments comments comment-list discussion responses replies thread reviews feedback",
    ),
    "comment": (
        "article div li",
        "comment comment comment-body comment-text reply response message user-comment",
    ),
    "form": ("section div", "newsletter subscribe signup search login form contact"),
    "byline": ("div footer", "byline meta author dateline post-meta"),
    "footer": (
        "footer",
        "footer footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}
# Common boilerplate phrases by region.
STOCK_PHRASES = {
    "menu": "Home|News|About us|Contact|Log in|Search|Next|Previous|Privacy policy|Terms of use|Skip to content",
    "notice": "We use cookies to improve your experience.|By using this site you accept cookies.|Enable JavaScript",
    "advert": "Advertisement|Sponsored|Buy now and save!|Special offer: click here",
    "teasers": "Related articles|Read more|Most popular|You may also like|Share this|Follow us|Recent posts",
    "comments": "Comments|3 comments|Leave a reply|Join the discussion|Reader comments",
    "form": "Subscribe to our newsletter|Your email|Name|Sign up|Submit|Send|Accept|Post comment",
    "footer": "© 2024|Copyright 2023. All rights reserved.|Powered by|Back to top",
}

FragmentRenderer = Callable[[], str]


class _SiteStyle:
    """Randomly chosen markup conventions for a site, with helpers to render elements in that style."""

    def __init__(self, rng: Random, prose: Sequence[str]):
        self.random, self.prose = rng, prose
        self.by_element, self.by_name = rng.choice(
            [(1, 0), (1, 0.5), (1, 1), (0, 1), (0.5, 0.7), (0, 0), (0, 0)]
        )
        self.stock = rng.choice([0, 0, 0.3, 0.8])
        self.coded = rng.choice([0, 0.5, 1])
        self.in_table = not self.by_element and self.chance(0.25)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, choices: str) -> str:
        return self.random.choice(choices.split())

    def some(self, *fragments: tuple[float, FragmentRenderer]) -> str:
        """Render each fragment with its given probability, in random order."""
        return "".join(
            render()
            for probability, render in self.random.sample(fragments, len(fragments))
            if self.chance(probability)
        )

    def repeat(self, render: FragmentRenderer, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        words = self.random.choice(self.prose).split(" ")
        count = self.random.randint(min_words, max_words)
        return " ".join(words[:count] if self.chance(0.5) else words[-count:])

    def says(self, region: str, min_words: int, max_words: int) -> str:
        use_stock_phrase = region in STOCK_PHRASES and self.chance(self.stock)
        return (
            self.random.choice(STOCK_PHRASES[region].split("|"))
            if use_stock_phrase
            else escape(self.words(min_words, max_words))
        )

    def element(self, tags: str, content: str, class_name: str = "") -> str:
        tag = self.pick(tags)
        if not class_name and tag == "div" and self.chance(self.coded):
            class_name = "".join(
                self.random.choices(
                    "bcdfgkqvxz0123456789-", k=self.random.randint(2, 6)
                )
            )
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if class_name
            else f"<{tag}>{content}</{tag}>"
        )

    def region(
        self, region: str, content: str, named: float = 0, plain: str = "div"
    ) -> str:
        """Render a region in the site's style. ``named`` is the minimum probability of a descriptive class name."""
        tags, class_names = REGIONS[region]
        class_name = (
            self.pick(class_names) if self.chance(max(self.by_name, named)) else ""
        )
        content = (
            self.element("div", content)
            if plain == "div" and self.chance(0.15)
            else content
        )
        return self.element(
            tags if self.chance(self.by_element) else plain, content, class_name
        )


class _Boilerplate(_SiteStyle):
    """Renders everything except the main text. ``plain`` is the fallback tag when no HTML5 element is used."""

    def links(self, region: str, max_words: int) -> str:
        links = [
            f"<a>{self.says(region, 1, max_words)}</a>"
            for _ in range(self.random.randint(1, 7))
        ]
        if self.chance(0.6):
            return self.element(
                "ul ul ol", "".join(f"<li>{link}</li>" for link in links)
            )
        return self.random.choice([" ", " | ", " &gt; ", "<br>"]).join(links)

    def line(self, region: str) -> str:
        """Render a sentence or two, sometimes with a link or inline styling."""
        text = self.says(region, 2, self.random.choice([8, 25, 90]))
        link_variants = [f"<a>{text}</a>", f"{text} <a>{self.says('menu', 1, 3)}</a>"]
        return self.random.choice(
            [text] * 4 + link_variants + [self.element("small span font i", text)]
        )

    def blurb(self, region: str) -> str:
        return (
            self.line(region)
            if self.chance(0.5)
            else self.element("p p p div center", self.line(region))
        )

    def heading(self, region: str) -> str:
        return (
            self.element("h2 h3 h3 h4 div", self.says(region, 1, 4))
            if self.chance(0.6)
            else ""
        )

    def button(self) -> str:
        return self.element("button", self.says("form", 1, 2))

    def menu(self, plain: str = "div") -> str:
        return self.region("menu", self.links("menu", 2), plain=plain)

    def header(self, plain: str = "div") -> str:
        site_name = self.says("header", 1, 4)
        logo = self.element(
            "div div p h1 h2 span",
            f"<a>{site_name}</a>" if self.chance(0.6) else site_name,
        )
        extras = self.some(
            (0.3, partial(self.blurb, "header")), (0.5, self.menu), (0.15, self.form)
        )
        return self.region("header", logo + extras, plain=plain)

    def insert(self, region: str, named: float = 0.4) -> str:
        """Render an advert or a notice."""
        if self.chance(0.15):
            return self.element("p", self.line(region), self.pick(REGIONS[region][1]))
        heading = self.heading(region) if self.chance(0.2) else ""
        return self.region(
            region, heading + self.blurb(region) + self.some((0.25, self.button)), named
        )

    def form(self) -> str:
        fields = self.repeat(
            lambda: self.element("label label p div", self.says("form", 1, 12))
            + "<input>",
            0,
            2,
        )
        content = (
            self.some((0.4, partial(self.blurb, "form")))
            + fields
            + self.some((0.8, self.button))
        )
        form = self.element("form", content)
        return (
            self.region("form", self.heading("form") + form)
            if self.chance(0.4)
            else form
        )

    def teasers(self) -> str:
        def render_teaser() -> str:
            title = self.element(
                "h3 h4 div p span", f"<a>{self.says('teaser', 2, 9)}</a>"
            )
            return self.element(
                "div li article" if self.by_element else "div li",
                title + self.blurb("teaser"),
            )

        items = (
            self.links("teaser", 9)
            if self.chance(0.65)
            else self.repeat(render_teaser, 1, 4)
        )
        return self.region("teasers", self.heading("teasers") + items)

    def sidebar(self, plain: str = "div", named: float = 0) -> str:
        def render_about() -> str:
            return self.heading("teasers") + self.repeat(
                lambda: self.element("p", self.says("sidebar", 8, 120)), 1, 2
            )

        widgets = self.some(
            (0.5, self.teasers),
            (0.6, render_about),
            (0.3, partial(self.links, "teaser", 6)),
            (0.2, self.form),
        )
        return self.region(
            "sidebar",
            widgets + self.some((0.2, partial(self.insert, "advert"))),
            named,
            plain,
        )

    def comments(self) -> str:
        author_tag = self.pick("div p h4 span b cite a")
        text_tag = self.pick("p p p div blockquote")
        has_author = self.chance(0.7)
        has_reply_link = self.chance(0.3)
        template = (
            self.region("comment", "{}")
            if self.by_name < 1 or self.chance(0.7)
            else "{}"
        )

        def render_comment() -> str:
            author = (
                self.element(
                    author_tag,
                    self.says("author", 1, 4) + " says:" * self.chance(self.stock),
                )
                * has_author
            )
            text = self.repeat(
                lambda: self.element(text_tag, self.says("comment", 3, 150)),
                1,
                1 + self.chance(0.3),
            )
            return template.format(author + text + "<a>Reply</a>" * has_reply_link)

        thread = (
            self.heading("comments")
            + self.repeat(render_comment, 1, 6)
            + self.some((0.3, self.form))
        )
        return self.region("comments", thread)

    def footer(self, plain: str = "div") -> str:
        if plain == "div" and self.chance(0.15 * self.by_name):
            return self.element(
                "p", self.line("footer"), self.pick(REGIONS["footer"][1])
            )
        content = self.some(
            (0.9, partial(self.blurb, "footer")), (0.4, self.menu), (0.1, self.form)
        )
        return self.region("footer", content, plain=plain)


class _SyntheticPage(_Boilerplate):
    """Renders an article surrounded by boilerplate. ``main_text`` collects the article's blocks in page order."""

    def __init__(self, rng: Random, prose: Sequence[str]):
        super().__init__(rng, prose)
        self.main_text: list[str] = []
        self.paragraph_tag = self.pick(
            "p p br" if self.in_table else "p p p p p p p div div br"
        )

    def kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Record and render a main text block. It may include emphasis or a link, and may omit its end tag."""
        self.main_text.append(self.words(min_words, max_words))
        words = escape(self.main_text[-1]).split(" ")
        if self.chance(0.3):
            inline_tag = self.pick("a a b b em i span strong code")
            start = self.random.randrange(len(words))
            start, end = (
                (0, len(words))
                if inline_tag != "a" and self.chance(0.5)
                else (start, start + 3)
            )
            words[start:end] = [self.element(inline_tag, " ".join(words[start:end]))]
        content = " ".join(words)
        if tag == "br":
            return f"<br>{content}<br>"
        if tag in REGIONS:
            return self.region(tag, content)
        return (
            f"<p>{content}<br>"
            if tag == "p" and self.chance(0.1)
            else f"<{tag}>{content}</{tag}>"
        )

    def paragraph(self) -> str:
        return self.kept(
            self.paragraph_tag, *((1, 12) if self.chance(0.2) else (200, 200))
        )

    def passage(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return self.repeat(partial(self.kept, tag, 1, max_words), 2, 4)

        renderer_weights = {
            self.paragraph: 70,
            lambda: self.kept(self.pick("h2 h2 h3 h4"), 1, 8) + self.paragraph(): 11,
            lambda: self.element("ul ol", render_items("li", 25)): 7,
            lambda: self.element("blockquote", self.kept("p", 5, 50)): 2,
            lambda: self.kept(self.pick("blockquote pre"), 5, 50): 4,
            lambda: self.element(
                "table",
                f"<tr>{render_items(self.pick('th td'), 2)}<tr>{render_items('td', 5)}",
            ): 3,
            lambda: self.element("figure", "<img>" + self.kept("figcaption", 3, 15)): 2,
            lambda: self.element(
                "dl", self.kept("dt", 1, 3) + self.kept("dd", 3, 25)
            ): 1,
        }
        return self.random.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def interruptions(self) -> str:
        """Render in-article boilerplate. Its prose is always marked up, as it would otherwise look like main text."""
        render_advert, render_notice = (
            partial(self.insert, region, 1) for region in ("advert", "notice")
        )
        render_sidebar = partial(self.sidebar, named=self.by_element < 1)
        return self.some(
            (0.25, render_advert),
            (0.05, render_notice),
            (0.1, self.teasers),
            (0.08, self.form),
            (0.08, render_sidebar),
        )

    def article(self, plain: str = "div") -> str:
        has_sections = self.chance(0.2)
        has_boilerplate = self.chance(0.55)
        has_rich_content = self.chance(0.65)

        def render_section() -> str:
            passages = self.repeat(
                self.passage if has_rich_content else self.paragraph, 1, 5
            )
            return (self.region("text", passages) if has_sections else passages) + (
                self.interruptions() if has_boilerplate else ""
            )

        title_tag = (
            "br"
            if self.paragraph_tag == "br" and self.chance(0.4)
            else self.pick("h1 h1 h1 h1 h1 h2 title")
        )
        header = self.kept(title_tag, 1, 14) if self.chance(0.9) else ""
        header += (
            self.region("byline", self.says("author", 2, 6), 1)
            if self.chance(0.15)
            else ""
        )
        header = (
            self.element("header div" if self.by_element else "div", header)
            if self.chance(0.2)
            else header
        )
        body = self.repeat(render_section, 1, self.random.choice([1, 3, 3, 8]))
        body = self.region("text", body) if self.chance(0.3) else body
        if has_boilerplate:
            footer_probability = 0.2 * (max(self.by_element, self.by_name) == 1)
            body += self.some(
                (0.2, self.menu),
                (0.15, self.teasers),
                (0.15, self.comments),
                (footer_probability, self.footer),
            )
        if plain == "div" and self.chance(0.12):
            return header + (self.region("article", body) if self.chance(0.7) else body)
        return self.region("article", header + body, plain=plain)

    def table(self) -> str:
        """Render a page with a table-based layout."""
        render_header, render_menu, render_sidebar = (
            partial(render, "td") for render in (self.header, self.menu, self.sidebar)
        )
        columns = (
            self.some((0.5, render_menu), (0.3, render_sidebar))
            + self.article("td")
            + self.some((0.5, render_sidebar))
        )
        comments = self.some((0.3, lambda: f"<td>{self.comments()}"))
        footer_in_table = self.chance(0.5)
        rows = f"<tr>{self.some((0.4, render_header), (0.4, render_menu))}<tr>{columns}<tr>{comments}<tr>{self.footer('td') * footer_in_table}"
        table = self.element(
            "table", self.element("tbody", rows) if self.chance(0.3) else rows
        )
        return (
            self.some((0.2, self.header))
            + table
            + ("" if footer_in_table else self.footer(self.pick("div center")))
        )

    def page(self) -> str:
        if self.in_table:
            return self.table()
        if self.chance(0.08):
            self.paragraph_tag = self.pick("p p div div br")
            return (
                self.article()
                if self.chance(0.5)
                else self.repeat(self.paragraph, 1, 3)
            )
        render_advert, render_notice = (
            partial(self.insert, region) for region in ("advert", "notice")
        )

        def maybe_wrap(content: str) -> str:
            return self.region("frame", content) if self.chance(0.35) else content

        if self.chance(0.08):
            return (
                self.some((0.7, self.menu), (0.3, self.header))
                + self.article()
                + self.some((0.5, self.footer))
            )
        main_column = self.some((0.2, self.menu), (0.2, render_advert)) + self.article()
        main_column += self.some(
            (0.35, self.comments),
            (0.25, self.teasers),
            (0.2, render_advert),
            (0.15, self.form),
        )
        columns = (
            self.some((0.25, self.sidebar))
            + maybe_wrap(main_column)
            + self.some((0.45, self.sidebar))
        )
        top = self.some(
            (0.7, self.header),
            (0.7, self.menu),
            (0.3, render_notice),
            (0.3, render_advert),
        )
        bottom = self.some((0.12, self.comments), (0.1, render_advert)) + self.some(
            (0.9, self.footer), (0.2, render_notice)
        )
        page = maybe_wrap(top + maybe_wrap(columns) + bottom)
        return self.element("form", page) if self.chance(0.03) else page


def generate_random_page(prose: Sequence[str], seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a random page. ``prose`` must contain non-empty, single-spaced strings."""
    page = _SyntheticPage(Random(seed), prose)
    return page.page(), "\n".join(page.main_text)
