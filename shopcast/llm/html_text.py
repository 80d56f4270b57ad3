"""Main-text extraction from web pages.

Every element of a page gets features: its tag, words in its attributes, how
much text and how many links it holds, its depth and its siblings.
Gradient-boosted trees score how likely it carries main text.  The scores are
then decoded from the leaves up, so that an element is only kept inside kept
ancestors, and a container is dropped when everything in it is better dropped.

The trees are trained on a few hundred page layouts that are composed by
rule, in which the place of the main text is known: in semantic tags, in named
or unnamed containers, in table cells, or loose in the body.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopcast.llm.boosting import BoostedTrees, train_boosted_trees

LAYOUTS = 400
# Comments, tags, declarations, and tags that never end properly, which are skipped.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
                    r"|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^<>]*>?", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|part)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME = re.compile(r"[a-z]+")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav",
           "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that an opening tag of the same group closes, up to the container named last.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
_TAG_GROUPS = [{"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl"}, {"a"},
               {"div", "section", "td", "table"}, {"article", "main"}, {"nav", "header", "footer", "aside", "menu"},
               {"form", "button", "select", "label", "input", "fieldset"}, {"html", "body"}]
_ASIDE_TAGS = _TAG_GROUPS[6] | _TAG_GROUPS[7]
MAIN_NAMES = ["article", "body", "content", "entry", "main", "post", "story", "text"]
OTHER_NAMES = ["ad", "ads", "advert", "author", "banner", "breadcrumb", "comment", "comments", "consent", "cookie",
               "disqus", "footer", "form", "header", "login", "masthead", "menu", "nav", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "reply", "replies", "respond", "search", "share", "sidebar",
               "social", "sponsor", "subscribe", "toolbar", "widget"]
_MAIN, _OTHER = set(MAIN_NAMES), set(OTHER_NAMES)


@dataclass
class Page:
    """Elements in page order with their parents, and text with its element and block."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    parts: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse(markup: str) -> Page:
    """Elements and texts of a page; tags left open are closed where browsers close them."""
    page, stack, block, at = Page(), [0], 0, 0
    while True:
        token = _TOKEN.search(markup, at)
        if text := markup[at:token.start() if token else len(markup)]:
            page.texts.append((stack[-1], block, html.unescape(text)))
        if not token:
            return page
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            page.texts.append((stack[-1], block, " "))
        block += tag in _BLOCKS
        if token[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if page.tags[stack[k]] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(markup, at)
            at = end.end() if end else len(markup)
            continue
        if tag in ("html", "body") and tag in (page.tags[k] for k in stack):
            continue
        rules = [({"p"}, {"td", "li", "div", "article", "section"})] if tag in _BLOCKS else []
        for group, containers in rules + ([_CLOSES[tag]] if tag in _CLOSES else []):
            for k in range(len(stack) - 1, 0, -1):
                if page.tags[stack[k]] in group:
                    del stack[k:]
                    break
                if page.tags[stack[k]] in containers:
                    break
        attributes = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(token[3])}
        page.parts.append(attributes.pop("part", page.parts[stack[-1]]))
        page.names.append(frozenset(n for value in attributes.values() for n in _NAME.findall(value)))
        page.tags.append(tag)
        page.parents.append(stack[-1])
        if tag not in _VOID:
            stack.append(len(page.tags) - 1)


def features(page: Page) -> np.ndarray:
    """One row of features for every element."""
    n = len(page.tags)
    chars, links, marks, inside, children, depth, aside, main = ([0] * n for _ in range(8))
    sibling, seen = [0] * n, {}
    for element, _, text in page.texts:
        length = len(text.strip())
        chars[element] += length
        links[element] += length if page.tags[element] == "a" else 0
        marks[element] += text.count(".") + text.count(",")
    for k in range(1, n):
        up = page.parents[k]
        depth[k] = depth[up] + 1
        aside[k] = aside[up] or page.tags[k] in _ASIDE_TAGS or bool(page.names[k] & _OTHER)
        main[k] = main[up] or page.tags[k] in _TAG_GROUPS[5] or bool(page.names[k] & _MAIN)
        children[up] += 1
        sibling[k] = seen[up, page.tags[k]] = seen.get((up, page.tags[k]), 0) + 1
    for k in range(n - 1, 0, -1):
        up = page.parents[k]
        for sums in (chars, links, marks):
            sums[up] += sums[k]
        inside[up] += inside[k] + 1
    size, tags = np.array(chars, float), np.array(inside, float)
    alike = [seen.get((page.parents[k], page.tags[k]), 1) for k in range(n)]
    columns = [np.log1p(size), size / max(1, chars[0]), size / (tags + 1), np.array(links) / np.maximum(size, 1),
               np.array(marks) / np.maximum(size, 1), np.log1p(tags), children, depth, sibling, alike, aside, main,
               [len(names & _OTHER) for names in page.names], [len(names & _MAIN) for names in page.names]]
    columns += [[tag in group for tag in page.tags] for group in _TAG_GROUPS]
    return np.array(columns, float).T


def decode(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """The most likely choice of elements in which none is kept inside a dropped one."""
    keep, drop = log_odds.tolist(), (-log_odds).tolist()
    for k in range(len(parents) - 1, 0, -1):
        keep[parents[k]] += max(keep[k], drop[k])
        drop[parents[k]] += drop[k]
    kept = [keep[0] > drop[0]]
    for k in range(1, len(parents)):
        kept.append(kept[parents[k]] and keep[k] > drop[k])
    return kept


def _layout(rng: random.Random) -> str:
    """A made-up page whose ``part`` attributes tell main text from the rest."""
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices("aeionrst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
        return text + rng.choice([".", "", "!", "."])

    def element(tag: str, name: str, inner: str, part: str = "other") -> str:
        attribute = rng.choice([f' class="{name}"', f' id="{name}"', f' class="site-{name} box"'])
        return f'<{tag} part="{part}"{attribute if rng.random() < 0.8 or tag == "div" else ""}>{inner}</{tag}>'

    def listed() -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"

    def extra() -> str:
        name = rng.choice(OTHER_NAMES)
        inner = rng.choice([listed, lambda: words(3, 40), lambda: f"<p>{words(5, 60)}</p><p>{words(3, 40)}</p>",
                            lambda: f"<h3>{words(1, 4)}</h3><p>{words(5, 50)}</p>"])()
        return element(rng.choice(["div", "div", "aside", "section", "form", "ul"]), name, inner)

    blocks = [f"<h1>{words(2, 12)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
        text = words(*rng.choice([(1, 3), (5, 30), (30, 120), (80, 300)]))
        blocks.append(rng.choice([f"<p>{text}</p>"] * 6 + [f"<p><b>{text}<br><p>{words(3, 40)}</p>", f"<h2>{words(1, 6)}</h2>",
                                  f"<ul><li>{text}</li><li>{words(3, 20)}</li></ul>", f"<blockquote>{text}</blockquote>",
                                  f'<p>{text} <a href="/">{words(1, 3)}</a> {words(2, 20)}</p>', f"<div>{text}</div>"]))
    blocks = [re.sub(r"<(\w+)", r'<\1 part="main"', block) for block in blocks]
    if rng.random() < 0.4:
        blocks.insert(rng.randint(1, len(blocks)), extra())
    inner = "".join(blocks)
    if rng.random() < 0.5:
        main = element(rng.choice(["article", "article", "main", "div", "section"]), rng.choice(MAIN_NAMES), inner, "main")
    else:
        name = rng.choice(["", "", f' class="{words(1, 2)}"', ' class="row"', ' id="page"', ' class="col wrapper"'])
        main = rng.choice([inner, inner, f'<div part="main"{name}>{inner}</div>',
                           f'<div part="main"{name}><div part="main">{inner}</div></div>',
                           f'<table><tr><td part="main"{name}>{inner}</td></tr></table>',
                           f"<table><tr><td>{extra()}</td><td part=\"main\">{inner}</td></tr></table>"])
    around = [element(rng.choice(["header", "div"]), "header", words(1, 6)) if rng.random() < 0.5 else "",
              element(rng.choice(["nav", "div"]), rng.choice(["nav", "menu"]), listed()),
              *(extra() for _ in range(rng.randint(0, 2))), main, *(extra() for _ in range(rng.randint(0, 3))),
              element(rng.choice(["footer", "div"]), "footer", words(2, 25))]
    body = "".join(around)
    if rng.random() < 0.2:
        body = f'<div class="{rng.choice(["page", "wrapper", "container", "outer"])}">{body}</div>'
    return f"<html><head><title>{words(1, 9)}</title></head><body>{body}</body></html>"


def labelled_layouts(n: int, seed: int) -> Iterator[tuple[Page, np.ndarray]]:
    """Made-up pages, and for each element whether it is, or holds, main text."""
    rng = random.Random(seed)
    for _ in range(n):
        page = parse(_layout(rng))
        labels = np.array([part == "main" for part in page.parts], float)
        for k in range(len(labels) - 1, 0, -1):
            labels[page.parents[k]] = max(labels[page.parents[k]], labels[k])
        yield page, labels


@cache
def text_model(layouts: int = LAYOUTS, seed: int = 1) -> BoostedTrees:
    """The trees, trained once in each process; the same arguments give the same trees."""
    rows, labels = zip(*((features(page), labels) for page, labels in labelled_layouts(layouts, seed)))
    return train_boosted_trees(np.concatenate(rows), np.concatenate(labels))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page, one line per block."""
    parsed = [parse(markup or "") for markup in pages]
    if not parsed:
        return []
    scores = np.split(model.log_odds(np.concatenate([features(p) for p in parsed])),
                      np.cumsum([len(p.tags) for p in parsed])[:-1])
    out = []
    for page, own in zip(parsed, scores):
        kept, blocks = decode(page.parents, own), {}
        for element, block, text in page.texts:
            if kept[element]:
                blocks[block] = blocks.get(block, "") + text
        lines = (" ".join(text.split()) for text in blocks.values())
        out.append("\n".join(line for line in lines if line))
    return out


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                      model: BoostedTrees | None = None) -> DataFrame:
    """Id, url, ``text`` and ``n_chars`` of every page.

    ``text`` is the main text, its blocks joined by line ends; it is empty for
    null or empty pages and for pages without main text.  Other columns are
    ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or text_model())
    schema = T.StructType([pages.schema[page_id], pages.schema[url], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = main_texts(part.column(2).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.select(page_id, url, html).mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
