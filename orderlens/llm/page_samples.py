"""Made-up web pages whose main blocks are known, to train the block labeller.

The pages vary in markup, order, length and language-like words, so that a
model trained on them relies on structure and context.  A MARK stands before
the text of every block that belongs to the article.
"""

from __future__ import annotations

from random import Random

MARK = "\ue000"
SYLLABLES = "ba co di en er fu ga ha in ka lo mi na on pe ra se ti un ver wi zo ung tion ment ado ique sch".split()
ARTICLE_NAMES = (
    "content post-content entry-content article-body story articleBody post-text main-text body-copy page-content "
    "text-column blog-post read-more-body".split()
)
WRAPPERS = "page wrapper container site outer layout row col inner grid main-wrap".split()
EXTRAS = {
    "menu": ("nav", "menu navigation navbar topnav main-menu breadcrumbs site-nav", "Home About Contact News Login Products Blog Shop"),
    "header": ("header", "header masthead site-header top-bar branding", "Welcome to the official site Search Sign in Subscribe"),
    "footer": ("footer", "footer site-footer bottom colophon copyright", "Copyright All rights reserved Privacy policy Terms Imprint"),
    "aside": ("aside", "sidebar widget related recommended popular rail secondary", "Related posts Most read Popular Tags Archive More stories"),
    "ad": ("div", "ad ads advert banner sponsored promo adsbygoogle sponsor", "Advertisement Sponsored Buy now Special offer Discount"),
    "notice": ("div", "cookie consent notice gdpr alert popup newsletter modal", "We use cookies Accept Subscribe to our newsletter Close"),
    "comments": ("section", "comments comment-list discussion replies respond disqus", "Comments Reply Posted by says Report Like Leave a comment"),
    "form": ("form", "form search signup login contact-form subscribe", "Name Email Submit Send Search Password Message Register"),
    "share": ("div", "share social tools share-buttons author-box meta", "Share Tweet Print Email Facebook Follow us Save"),
}


def sentence(rng: Random, words: int) -> str:
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + rng.choice("....!?")


def passage(rng: Random, most: int) -> str:
    return " ".join(sentence(rng, rng.randint(1, 18)) for _ in range(rng.randint(1, most)))


def named(rng: Random, tag: str, names: list[str]) -> str:
    kind = rng.choice(["class", "class", "id"])
    noise = rng.choice(["", "", " " + "".join(rng.choices(SYLLABLES, k=2))])
    return f'<{tag} {kind}="{rng.choice(names)}{noise}">' if names else f"<{tag}>"


def extra(rng: Random, kind: str) -> str:
    """A part that is not the article: a menu, an advert, reader comments and so on."""
    semantic, names, phrases = EXTRAS[kind]
    tag = semantic if rng.random() < 0.6 else "div"
    start = f"<{tag}>" if tag not in ("div", "section") and rng.random() < 0.6 else named(rng, tag, names.split())
    words = phrases.split()

    def phrase() -> str:
        short = " ".join(rng.sample(words, rng.randint(1, 4)))
        return rng.choice([short, sentence(rng, rng.randint(1, 5)), f"{short} {sentence(rng, 4)}"])

    if kind in ("menu", "share") or kind in ("aside", "footer", "header") and rng.random() < 0.5:
        items = "".join(f'<li><a href="#">{phrase()}</a></li>' for _ in range(rng.randint(2, 12)))
        inside = f"<ul>{items}</ul>"
    elif kind == "comments":
        shown = [f"<p>{passage(rng, 6)}</p>" if rng.random() < 0.7 else passage(rng, 4) for _ in range(rng.randint(1, 6))]
        inside = f"<h3>{phrase()}</h3>" + "".join(f"<{t}><div>{phrase()}</div>{x}</{t}>" for x in shown for t in [rng.choice(["li", "div", "article"])])
    elif kind == "form":
        inside = "".join(f"<label>{phrase()}</label><input>" for _ in range(rng.randint(1, 4))) + f"<button>{phrase()}</button>"
    else:
        texts = [rng.choice([phrase(), passage(rng, 4)]) for _ in range(rng.randint(1, 4))]
        inside = texts[0] if rng.random() < 0.5 else "".join(f"<p>{x}</p>" for x in texts)
    return f"{start}{inside}</{tag}>"


def article(rng: Random) -> str:
    parts = [f"<{h}>{MARK}{sentence(rng, rng.randint(1, 12))}</{h}>" for h in ["h1", "h1", "h2"][: rng.randint(0, 1)]]
    for _ in range(rng.choice([1, 2, 4, 8, 16, 30])):
        text = MARK + passage(rng, rng.choice([1, 1, 3, 12]))
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p>{text}" + rng.choice(["</p>", "</p>", "<br>"]))
        elif kind < 0.82:
            parts.append(f"<{rng.choice(['h2', 'h3'])}>{MARK}{sentence(rng, rng.randint(1, 7))}</h2></h3>")
        elif kind < 0.9:
            items = "".join(f"<li>{MARK}{sentence(rng, rng.randint(1, 14))}</li>" for _ in range(rng.randint(1, 6)))
            parts.append(f"<ul>{items}</ul>")
        elif kind < 0.96:
            parts.append(f"<{rng.choice(['blockquote', 'pre'])}>{text}</blockquote></pre>")
        else:
            parts.append("<table><tr>" + "".join(f"<td>{MARK}{sentence(rng, rng.randint(1, 4))}</td>" for _ in range(3)) + "</tr></table>")
        if rng.random() < 0.06:
            parts.append(extra(rng, rng.choice(["ad", "share", "aside", "form", "notice"])))
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    start = f"<{tag}>" if tag in ("article", "main") and rng.random() < 0.7 else named(rng, tag, ARTICLE_NAMES)
    return f"{start}{''.join(parts)}</{tag}>"


def sample_page(rng: Random) -> str:
    def some(kinds: list[str], chance: float) -> list[str]:
        return [extra(rng, kind) for kind in kinds if rng.random() < chance]

    before = some(["notice", "header", "menu", "ad", "share", "aside"], 0.45)
    after = some(["share", "ad", "comments", "aside", "form", "footer"], 0.45)
    rng.shuffle(before)
    body = "".join([*before, article(rng), *after])
    for _ in range(rng.randint(0, 3)):
        body = f"{named(rng, 'div', WRAPPERS)}{body}</div>"
    title = f"<head><title>{sentence(rng, 6)}</title></head>" if rng.random() < 0.8 else ""
    return f"<html>{title}<body>{body}</body></html>"
