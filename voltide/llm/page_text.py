"""Main text of web pages from a tree-structured graphical model over the page's elements.

Every element and every block of text is a binary variable: does it hold article text?
Markup, class names, links and the shape of the text speak for or against each one, and
potentials tie each to its parent.  Elements that name themselves an aside are observed as
such, unless they turn out to wrap the page.  Sum-product messages go up and down the tree once and give exact marginals, so that
a well-written reader comment is still dropped with the section around it.

Pages that mark their article with ``<article>`` or ``<main>`` are the labelled ones.  Half
of them are learned from without their markup, so that the model can do without it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.labelled import fit_linear
from voltide.llm.staging import read, slices

PAGES = 2_000  # labelled pages the model is fitted on, about, at most
LONGEST = 200_000  # characters of a page it is fitted on, to bound the driver's memory

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^<>])*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s]*))?""")
MAY_HIDE = re.compile(r"hidden|style", re.IGNORECASE)  # without these no attribute hides an element

# Elements whose content is never running text.
SILENT = frozenset("button canvas datalist iframe math noscript object option script select style svg template textarea title".split())
# Elements whose content is plain characters up to the closing tag.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("aside dialog footer header menu nav".split())  # a header inside an article belongs to it
TEXTUAL = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
FRAME = frozenset("body head html".split())
# End tags may be missing: an opening tag of the first group ends open elements of the second.
# Every block ends an open paragraph.
ENDS = (("li", "li"), ("dt dd", "dt dd"), ("td th", "td th"), ("tr", "td th tr"), ("tbody tfoot thead", "td th tr tbody tfoot thead"))
CLOSES = {t: frozenset(["p", *ended.split()]) for begun, ended in ENDS for t in begun.split()}
PARAGRAPH = frozenset(["p"])
# Words in class names, ids and roles.
ASIDE_NAMES = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent cookie cookies disclaimer discussion disqus footer form header masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# With one of these, a class name tells how a wrapper is laid out: "no-sidebar", "has-comments".
STATES = frozenset("has hide is no not show with without".split())
ARTICLE_NAMES = frozenset("article articlebody body content entry main post prose story text".split())

FEATURES = ("article", "aside", "textual", "aside_name", "article_name", "linked", "words", "sentence", "rights", "block")
# What each feature says before any page has been seen; pages correct it.  Asides are observed.
PRIOR = (3.0, 0.0, 0.5, 0.0, 1.5, -3.0, 0.4, 1.0, -2.0, -0.5, 0.0)
MARKUP = 5  # the first features, hidden in half of the training


def hidden(attributes: str) -> bool:
    """Whether an element's attributes keep it from being shown."""
    if not MAY_HIDE.search(attributes):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), html.unescape(value.strip("\"'")).strip().lower()
        if name == "hidden" and value != "false" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            rules = {k.strip(): v.split("!")[0].strip() for k, _, v in (rule.partition(":") for rule in value.split(";"))}
            if rules.get("display") == "none" or rules.get("visibility") == "hidden":
                return True
    return False


class Page:
    """A parsed page: parent and features of each variable, and the text of the blocks."""

    def __init__(self, source: str):
        self.parent, self.features, self.tags = [-1], [[0.0] * len(FEATURES)], [""]
        self.texts: dict[int, str] = {}
        self._stack, self._parts, self._linked, self._link = [0], [], 0, 0
        self._unseen: list[str] = []  # open elements from one without visible text inwards
        at, end = 0, len(source)
        while at < end:
            m = TAG.search(source, at)
            if not self._unseen:
                self._add(source[at : m.start() if m else end])
            if not m:
                break
            at, name = m.end(), (m[2] or "").lower()
            if not name or self._unseen and self._stays_unseen(name, bool(m[1])):
                continue
            if not m[1] and (name in SILENT or name not in VOID and name not in FRAME and hidden(m[3])):
                if name in RAW:
                    close = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(source, at)
                    at = close.end() if close else end
                elif not m[3].endswith("/"):
                    if name not in INLINE and name not in SILENT:
                        self._flush()
                        self._close(name)
                    self._unseen = [name]
            elif name == "br":
                self._parts.append(" ")
            elif name == "a":
                self._link = 0 if m[1] else len(self._stack)
            elif name in INLINE or name == "head" or name in VOID and name != "hr":
                pass
            elif m[1]:
                self._end(name)
            else:
                self._begin(name, m[3])
        self._flush()
        self._weigh()

    def _stays_unseen(self, name: str, ends: bool) -> bool:
        """Follow a tag inside an element without visible text; False if the tag lies behind it."""
        unseen = self._unseen
        if ends:
            if name in unseen:
                while unseen.pop() != name:
                    pass
            elif name not in INLINE and any(self.tags[i] == name for i in self._stack):
                unseen.clear()  # an element around it ends
                return False
        elif len(unseen) == 1 and name not in INLINE and (name not in VOID or name == "hr") and name not in SILENT and unseen[0] in CLOSES.get(name, PARAGRAPH):
            unseen.clear()
            return False
        elif name not in VOID:
            unseen.append(name)
        return True

    def _add(self, text: str) -> None:
        if text:
            self._parts.append(text)
            self._linked += len(text) if self._link else 0

    def _flush(self) -> None:
        """End the running block of text and hang it under the open element."""
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            words = text.count(" ") + 1
            self.texts[len(self.parent)] = text
            self.parent.append(self._stack[-1])
            linked = min(1.0, self._linked / len(text))
            self.features.append([0.0, 0.0, 0.0, 0.0, 0.0, linked, float(np.log1p(words)), float(text[-1] in ".!?\"'…”»:;"), float("©" in text[:40]), 1.0])
            self.tags.append("")
        self._parts, self._linked = [], 0

    def _close(self, name: str) -> None:
        """End the open elements that an opening tag ends."""
        while self.tags[self._stack[-1]] in CLOSES.get(name, PARAGRAPH):
            self._stack.pop()
        self._leave()

    def _leave(self) -> None:
        if len(self._stack) < self._link:  # a link ends with the block it began in
            self._link = 0

    def _begin(self, name: str, attributes: str) -> None:
        self._flush()
        self._close(name)
        if name == "hr":
            return
        aside = name in ASIDE and not (name == "header" and any(self.tags[i] in ARTICLE for i in self._stack)) or name == "form"
        said = named = False
        if attributes and (names := [set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", x).lower())) for value in NAMES.findall(attributes) for x in value.split()]):
            said = any(x & ARTICLE_NAMES for x in names)
            named = not said and name not in FRAME and name not in ARTICLE and any(x & ASIDE_NAMES and not x & STATES for x in names)
        self.parent.append(self._stack[-1])
        self.features.append([float(name in ARTICLE), float(aside), float(name in TEXTUAL), float(named), float(said), 0.0, 0.0, 0.0, 0.0, 0.0])
        self.tags.append(name)
        self._stack.append(len(self.parent) - 1)

    def _end(self, name: str) -> None:
        self._flush()
        for depth in range(len(self._stack) - 1, 0, -1):
            if self.tags[self._stack[depth]] == name:
                del self._stack[depth:]
                break
        self._leave()

    def _weigh(self) -> None:
        """Correct what single elements say by what they hold.

        A link speaks against a block as far as the text around it is links too, as in a menu.
        A form or an element named like an aside is neither if it holds the page's headline and
        most of its sentences: it wraps the page.
        """
        size = len(self.parent)
        length, linked, prose, headline = [0] * size, [0.0] * size, [0] * size, [tag == "h1" for tag in self.tags]
        for i in range(size - 1, 0, -1):
            if i in self.texts:
                length[i] = len(self.texts[i])
                linked[i] = self.features[i][5] * length[i]
                prose[i] = length[i] if self.features[i][7] else 0
            for held in (length, linked, prose, headline):
                held[self.parent[i]] += held[i]
        for i in range(1, size):
            f, around = self.features[i], self.parent[i]
            if f[5]:
                if self.tags[around] in TEXTUAL and around:
                    around = self.parent[around]
                f[5] *= linked[around] / length[around]
            elif (f[3] or self.tags[i] == "form") and headline[i] and 2 * prose[i] > prose[0]:
                f[1] = f[3] = 0.0

    def labels(self) -> list[int] | None:
        """Which variables hold article text, as the page's own markup tells; None if it doesn't."""
        if not ARTICLE & set(self.tags):
            return None
        inside = [0] * len(self.parent)
        for i in range(1, len(inside)):
            f = self.features[i]
            inside[i] = 0 if f[1] or f[3] else 1 if f[0] else inside[self.parent[i]]
        held = [0] * len(inside)
        for i in range(len(inside) - 1, 0, -1):  # an element counts if any block in it does
            held[i] |= int(i in self.texts and inside[i])
            held[self.parent[i]] |= held[i]
        return held


class ContentModel:
    """Evidence weights of single variables and potentials between parent and child."""

    def __init__(self, weights: list[float], potentials: list[list[float]]):
        self.weights, self.potentials = weights, potentials

    def marginals(self, page: Page) -> list[float]:
        """Probability of each variable, by one pass of messages up the tree and one down.

        All messages are ratios of "article" to "not article".
        """
        (n0, n1), (y0, y1) = self.potentials  # P(child | parent not article), P(child | parent article)
        *weights, constant = self.weights
        clip = lambda x: min(x, 1e60)
        belief = [float(np.exp(min(max(constant + sum(w * x for w, x in zip(weights, f) if x), -60), 60))) * (not f[1] and not f[3]) for f in page.features]
        up = [1.0] * len(belief)
        for i in range(len(belief) - 1, 0, -1):
            up[i] = (y0 + y1 * belief[i]) / (n0 + n1 * belief[i])
            belief[page.parent[i]] = clip(belief[page.parent[i]] * up[i])
        for i in range(1, len(belief)):
            above = clip(belief[page.parent[i]] / up[i])
            belief[i] = clip(belief[i] * (n1 + y1 * above) / (n0 + y0 * above))
        return [b / (1 + b) for b in belief]

    def text(self, source: str | None) -> str:
        page = Page(source or "")
        if not page.texts:
            return ""
        likely = self.marginals(page)
        return "\n\n".join(t for i, t in page.texts.items() if likely[i] >= 0.5)


def fit(sources: list[str]) -> ContentModel:
    """Learn from the pages that label themselves; without any, the prior weights stand."""
    rows, truth, pairs = [], [], np.array([[60.0, 0.06], [20.0, 40.0]])
    for n, source in enumerate(sources):
        page = Page(source)
        labels = page.labels()
        if labels:
            features = np.array(page.features[1:])
            use = np.ones(len(features), bool) if n % 2 else (features[:, 1] == 0) & (features[:, 3] == 0)
            if n % 2:
                features[:, :MARKUP] = 0
            rows.append(features[use])
            truth += np.array(labels[1:])[use].tolist()
            for child, parent in zip(labels[1:], page.parent[1:]):
                pairs[labels[parent], child] += 1
    weights = np.array(PRIOR)
    if rows:
        weights = fit_linear(np.concatenate(rows), np.array(truth, float), ridge=20.0, prior=weights)
        share = np.clip(np.mean(truth), 0.02, 0.98)
        weights[-1] -= np.log(share / (1 - share))  # the potentials carry how common article text is
    return ContentModel(weights.tolist(), (pairs / pairs.sum(1, keepdims=True)).tolist())


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): its ``text``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by an empty line.  Null, empty and text-free pages have an empty text.
    Repeated rows stay repeated; other columns are ignored.  The model is fitted on about
    ``PAGES`` pages of less than ``LONGEST`` characters; every page is extracted whole.
    """
    share = min(1.0, PAGES / max(1, pages.count()))
    some = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(1_000_000 * share)).where(F.length("html") < LONGEST)
    model = fit([r.html for r in some.select("page_id", "html").orderBy("page_id").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [model.text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every crawled page, ready for the corpus."""
    return main_text(read(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
