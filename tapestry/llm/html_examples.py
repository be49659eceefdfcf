"""Invented web pages with known article text, from which the extractor learns.

Pages differ in their elements, attribute names, nesting and lengths, so that no single
sign decides.  Article blocks carry an invisible mark.
"""

from __future__ import annotations

import random

MARK = "\u2060"
#: Element, attribute words and shape of the parts around an article.
AROUND = {
    "menu": (["nav", "div", "ul", "menu"], "nav menu navbar breadcrumb navigation topnav tabs pagination pager", "links"),
    "header": (["header", "div"], "header masthead banner topbar branding logo site-header", "short"),
    "footer": (["footer", "div"], "footer bottom copyright colophon site-footer legal", "short"),
    "sidebar": (["aside", "div", "section"], "sidebar aside related widget recommended trending popular more-stories rail", "any"),
    "notice": (["div", "section", "aside", "p"], "notice cookie consent alert popup modal newsletter subscribe gdpr banner-message paywall", "short"),
    "advert": (["div", "aside", "section", "p"], "ad ads advert advertisement promo sponsored adsense ad-slot sponsor", "short"),
    "form": (["form", "div"], "search login signup form contact-form subscribe-form", "form"),
    "comments": (["section", "div", "ol", "ul"], "comments comment replies discussion disqus respond comment-list responses", "long"),
    "share": (["div", "ul", "p"], "share social sharing follow-us tags byline-tools toolbar", "links"),
}
CONTENT = "article content post entry body story text main article-body post-content entry-content page-content"
NEUTRAL = "row col container wrapper box inner left block clearfix section item grid"


class _Writer:
    def __init__(self, draw: random.Random):
        self.draw = draw
        self.words = ["".join(draw.choices("aeioubdklmnrst", k=draw.randint(2, 9))) for _ in range(400)]

    def sentence(self, low: int, high: int) -> str:
        words = self.draw.choices(self.words, k=self.draw.randint(low, high))
        for at in range(6, len(words), 9):
            words[at] += self.draw.choice([",", ".", ".", "?", ";"])
        return " ".join(words).capitalize() + self.draw.choice([".", ".", ".", ""])

    def names(self, words: str, share: float) -> str:
        pick = self.draw.choice(words.split()) if self.draw.random() < share else self.draw.choice(NEUTRAL.split())
        return "" if self.draw.random() > 0.5 + share / 2 else f' {self.draw.choice(["class", "class", "id"])}="{pick}{self.draw.choice(["", "", " " + self.draw.choice(NEUTRAL.split()), f"-{self.draw.randint(1, 99)}"])}"'

    def around(self, kind: str) -> str:
        draw, (tags, words, shape) = self.draw, AROUND[kind]
        tag = draw.choice(tags)
        plain = tag in ("div", "section", "ul", "ol", "p")
        shape = draw.choice(["links", "short", "long"]) if shape == "any" else shape
        if shape == "links":
            links = [f'<a href="#">{self.sentence(1, 4)}</a>' for _ in range(draw.randint(2, 9))]
            inside = "".join(f"<li>{x}</li>" for x in links) if tag != "p" else " | ".join(links)
            inside = f"<ul>{inside}</ul>" if tag not in ("ul", "ol", "menu", "p") else inside
        elif shape == "form":
            inside = f"<label>{self.sentence(1, 3)}</label><input><button>{self.sentence(1, 2)}</button>"
        elif shape == "long":
            item = "li" if tag in ("ul", "ol") else "div"
            inside = "".join(f"<{item}{self.names(words, 0.6)}><p>{self.sentence(4, 60)}</p></{item}>" for _ in range(draw.randint(1, 5)))
            inside = inside if item == "li" or draw.random() < 0.5 else f"<h3>{self.sentence(1, 3)}</h3>{inside}"
        else:
            text = self.sentence(2, 30)
            inside = text if tag == "p" or draw.random() < 0.5 else f"<p>{text}</p>"
        return f"<{tag}{self.names(words, 1.0 if plain else 0.5)}>{inside}</{tag}>"

    def article(self) -> str:
        draw, kept = self.draw, lambda low, high: MARK + self.sentence(low, high)
        blocks = [f"<h1>{kept(2, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.choice([1, 2, 3, 5, 8, 14])):
            form = draw.random()
            if form < 0.75:
                blocks.append(f"<p>{kept(1, draw.choice([3, 12, 60, 150]))}</p>")
            elif form < 0.82:
                blocks.append(f"<h2>{kept(1, 8)}</h2>")
            elif form < 0.88:
                blocks.append("<ul>" + "".join(f"<li>{kept(1, 15)}</li>" for _ in range(draw.randint(2, 6))) + "</ul>")
            elif form < 0.92:
                blocks.append(f"<blockquote>{kept(4, 40)}</blockquote>")
            elif form < 0.95:
                blocks.append("<table>" + "".join(f"<tr><td>{kept(1, 3)}</td><td>{kept(1, 3)}</td></tr>" for _ in range(3)) + "</table>")
            elif form < 0.97:
                blocks.append(f"<pre>{kept(3, 20)}</pre>")
            else:
                blocks.append(self.around(draw.choice(["advert", "share", "notice", "sidebar"])))
        tag = draw.choice(["article", "article", "main", "div", "section"])
        body = f"<{tag}{self.names(CONTENT, 0.5 if tag in ('article', 'main') else 0.95)}>{''.join(blocks)}</{tag}>"
        for _ in range(draw.choice([0, 0, 1, 2])):
            body = f"<div{self.names(NEUTRAL, 0.5)}>{body}</div>"
        return body

    def page(self) -> str:
        draw = self.draw
        before = [k for k in ("notice", "header", "menu", "advert", "form", "share") if draw.random() < 0.45]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "notice", "menu") if draw.random() < 0.4] + ["footer"] * (draw.random() < 0.8)
        parts = [*map(self.around, before), self.article(), *map(self.around, after)]
        return f"<html><head><title>{self.sentence(1, 5)}</title></head><body>{''.join(parts)}</body></html>"


def pages(count: int, seed: int = 23) -> list[str]:
    writer = _Writer(random.Random(seed))
    return [writer.page() for _ in range(count)]
