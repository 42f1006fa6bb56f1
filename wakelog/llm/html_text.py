"""Extract the main text of web pages with a conditional random field over their text blocks.

A page is cut into blocks, the runs of text between block-level tags. Each block is described
by the tags and class names around it and by its text. A linear-chain conditional random
field, trained on labelled pages, weighs these features together with how labels follow each
other, and the most likely labelling of the whole page (Viterbi) says which blocks are the
article.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakelog.llm.common import drop_named, quoted, read

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre
    section select summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("noscript script style svg template textarea title iframe object".split())
NAME = re.compile(r"[a-z]+")


class BlockParser(HTMLParser):
    """Collects (features, text) of a page's blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[frozenset[str], str]] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.text: list[str] = []
        self.linked = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = frozenset().union(*(marks for _, marks in self.open))
            leaf = next((tag for tag, _ in reversed(self.open) if tag in BLOCK_TAGS), "none")
            words = text.count(" ") + 1
            self.blocks.append((around | {f"in {leaf}", f"words {min(5, words.bit_length())}",
                                          f"linked {2 * self.linked > len(text)}", f"sign {text[0] in '©®™'}"}, text))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open and any(t == "p" for t, _ in self.open):
                self.leave("p")  # a block ends an open paragraph
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID_TAGS:
            marks = {tag} if tag in BLOCK_TAGS else set()
            for name, value in attrs:
                if name in ("class", "id", "role") and value and tag in BLOCK_TAGS:
                    marks.update(f".{w}" for w in NAME.findall(value.lower()))
            self.open.append((tag, frozenset(marks)))
            self.unseen += tag in UNSEEN_TAGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.unseen -= sum(t in UNSEEN_TAGS for t, _ in self.open[at:])
                del self.open[at:]
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Take a broken declaration like ``<![ x]>`` for a comment up to the next ">", as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return len(self.rawdata) if end < 0 else end + 1

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if any(t == "a" for t, _ in self.open[-3:]):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[frozenset[str], str]]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


# Names that page templates in common use give to the parts around an article.
AROUND = """ad ads advert advertisement banner sponsored promo sidebar widget related share social newsletter
    subscribe cookie consent notice alert popup modal menu navbar navigation breadcrumb topbar masthead pagination
    footer copyright comments comment replies disqus login search""".split()
ARTICLE = "content article post entry story text body main".split()


def labelled_pages(n: int = 600, seed: int = 3) -> list[tuple[str, list[int]]]:
    """Made-up pages to train on, with 1 for each block of the article and 0 for others.

    They vary what real templates vary: tags or class names for each part, parts inside or
    after the article, short and long texts in every place, missing end tags.
    """
    draw = random.Random(seed)

    def text(most: int) -> str:
        return " ".join("".join(draw.choices("abcdefghijklmnoprstuvwy", k=draw.randint(1, 10)))
                        for _ in range(draw.randint(1, most)))

    def around() -> tuple[str, int]:
        kind = draw.choice(["nav", "aside", "footer", "header", "form", "div", "div", "div", "section"])
        name = draw.choice(AROUND)
        named = kind in ("div", "section") or draw.random() < 0.3
        mark = f' {draw.choice(["class", "id"])}="{name}{draw.choice(["", "-box", " wide", "-1"])}"' if named else ""
        if kind == "nav" or draw.random() < 0.2:
            items = draw.randint(1, 6)
            return f"<{kind}{mark}><ul>" + "".join(f'<li><a href="/">{text(3)}</a></li>' for _ in range(items)) + f"</ul></{kind}>", items
        sign = "&copy; " if kind == "footer" and draw.random() < 0.7 else ""
        blocks = draw.randint(1, 3) if draw.random() < 0.5 else 0
        inner = "".join(f"<p>{text(30)}</p>" for _ in range(blocks)) or sign + text(30)
        return f"<{kind}{mark}>{inner}</{kind}>", max(1, blocks)

    pages = []
    for _ in range(n):
        html, labels = ["<html><body>"], []

        def add_around(most: int) -> None:
            for _ in range(draw.randint(0, most)):
                part, blocks = around()
                html.append(part)
                labels.extend([0] * blocks)

        add_around(4)
        tag = draw.choice(["article", "article", "main", "div"])
        html.append(f"<{tag}>" if tag != "div" and draw.random() < 0.6 else f'<{tag} class="{draw.choice(ARTICLE)}">')
        for k in range(draw.randint(1, 9)):
            leaf = "h1" if k == 0 and draw.random() < 0.8 else draw.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            html.append(f"<{leaf}>{text(draw.choice([2, 10, 80]))}" + f"</{leaf}>" * (leaf != "p" or draw.random() < 0.8))
            labels.append(1)
            if draw.random() < 0.1:
                add_around(1)
        html.append(f"</{tag}>")
        add_around(4)
        pages.append(("".join(html), labels))
    return pages


Model = tuple[dict[str, np.ndarray], np.ndarray]


def fit_chain(pages: list[tuple[list[frozenset[str]], list[int]]], steps: int = 150, decay: float = 1e-3) -> Model:
    """Feature weights for each label and scores of label changes, by maximum likelihood.

    Forward and backward sums run over all pages at once, block by block.
    """
    ids = {f: k for k, f in enumerate(sorted({f for seen, _ in pages for b in seen for f in b}))}
    n, longest = len(pages), max(len(labels) for _, labels in pages)
    page, place, feature = (np.array(x) for x in zip(*(
        (i, t, ids[f]) for i, (seen, _) in enumerate(pages) for t, block in enumerate(seen) for f in block)))
    lengths = np.array([len(labels) for _, labels in pages])
    there = np.arange(longest)[None, :] < lengths[:, None]
    truth = np.zeros((n, longest, 2))
    for i, (_, labels) in enumerate(pages):
        truth[i, np.arange(len(labels)), labels] = 1
    steps_seen = np.einsum("ita,itb->ab", truth[:, :-1], truth[:, 1:])
    weights = np.zeros((len(ids) + 2, 2))  # the last two rows are the label changes
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        change = weights[-2:]
        score = np.zeros((n, longest, 2))
        np.add.at(score, (page, place), weights[feature])
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + change, axis=1)
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(change + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], onward, 0)
        total = np.logaddexp.reduce(forward[np.arange(n), lengths - 1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        both = np.exp(np.clip(forward[:, :-1, :, None] + change + (score + backward)[:, 1:, None, :]
                              - total[:, None, None, None], -700, 0)) * there[:, 1:, None, None]
        gradient = decay * weights
        np.add.at(gradient, feature, (chance - truth)[page, place] / n)
        gradient[-2:] += (both.sum(axis=(0, 1)) - steps_seen) / n
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return {f: weights[k] for f, k in ids.items()}, weights[-2:]


@lru_cache(maxsize=1)
def default_model() -> Model:
    """Trained on the made-up pages; the same on every machine."""
    return fit_chain([([seen for seen, _ in page_blocks(html)], labels) for html, labels in labelled_pages()])


def label_blocks(blocks: list[frozenset[str]], model: Model) -> list[int]:
    """The most likely labels of a page's blocks (Viterbi)."""
    weights, change = model
    (c00, c01), (c10, c11) = change.tolist()
    zero, one, back = 0.0, 0.0, []
    for k, seen in enumerate(blocks):
        own = sum((weights[f] for f in seen if f in weights), np.zeros(2)).tolist()
        if k:
            back.append((int(one + c10 > zero + c00), int(one + c11 > zero + c01)))
            zero, one = max(zero + c00, one + c10), max(zero + c01, one + c11)
        zero, one = zero + own[0], one + own[1]
    labels = [int(one > zero)] if blocks else []
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(html: str | None, model: Model) -> str:
    blocks = page_blocks(html)
    labels = label_blocks([seen for seen, _ in blocks], model)
    return "\n\n".join(text for (_, text), label in zip(blocks, labels) if label)


def _extract(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(h, model) for h in batch.column(0).to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*batch.schema.names[1:], "text"])


def extract_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, one row per page.

    White space inside a block becomes one space, and blocks are joined by an empty line. Null
    and empty pages, and pages without an article, have an empty text. An existing column named text is replaced.
    """
    kept = drop_named(pages, "html", "text")
    columns = [F.col(quoted(c)) for c in kept.columns]
    schema = StructType(kept.schema.fields + StructType.fromDDL("text string").fields)
    return (pages.select(F.col("html").cast("string"), *columns)
            .mapInArrow(partial(_extract, model=model or default_model()), schema))


def pages_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
