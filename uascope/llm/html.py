"""Extract the main text of web pages with a recurrent block labeller.

A page is read as a sequence of leaf blocks, each with the path of tags, classes and ids
above it.  A bidirectional LSTM in numpy reads hashed vectors of paths and words, so every
block is judged within the whole page, and labels it as main text or not.

The labeller is trained once per session, in a few seconds, on page layouts that
``example_pages`` makes up: articles in various containers among menus, headers, footers,
sidebars, notices, adverts, forms and reader comments.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uascope.llm.text import plain

INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("head script style noscript template iframe object svg math select textarea button".split())
IN_HEAD = set("base link meta noscript script style template title".split())  # any other tag ends the head
NOT_IN_BUTTON = set("article aside dl footer form h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split())
IN_SELECT = set("hr optgroup option script template".split())
PATH_SIZE, WORD_SIZE, STATES = 256, 64, 16


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float  # share of the characters inside links


def _names(tag: str, attributes: list[tuple[str, str | None]]) -> list[str]:
    marks = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role"))
    return [tag, *(f".{m}" for m in re.findall(r"[a-z0-9]+", marks.lower()))]


class BlockReader(HTMLParser):
    """Collects the leaf blocks of a page; unclosed tags and stray ends do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, list[str]]] = []
        self.parts: list[tuple[str, bool]] = []

    def finish(self) -> None:
        text = " ".join("".join(p for p, _ in self.parts).split())
        if text:
            linked = sum(len(p) for p, link in self.parts if link) / max(1, sum(len(p) for p, _ in self.parts))
            self.blocks.append(Block(tuple(n for tag, names in self.open if tag not in INLINE for n in names), text, linked))
        self.parts = []

    def leave(self, tag: str) -> None:
        """End elements that ``tag`` cannot be part of; pages may leave out their end tags."""
        for k, (name, _) in enumerate(self.open):
            if (name == "head" and tag not in IN_HEAD) or (name == "button" and tag in NOT_IN_BUTTON) or (name == "select" and tag not in IN_SELECT):
                self.finish()
                del self.open[k:]
                break

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.leave(tag)
        if tag == "br":
            self.parts.append((" ", False))
        if tag not in INLINE:
            self.finish()
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):  # these end an open one of their kind
                for k in range(len(self.open) - 1, -1, -1):
                    if self.open[k][0] == tag:
                        del self.open[k:]
                        break
                    if self.open[k][0] not in INLINE and self.open[k][0] not in ("p", "td", "th"):
                        break
        if tag not in VOID:
            self.open.append((tag, _names(tag, attributes)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k : k + 1 if tag in INLINE else None]  # an inline tag ends alone
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.leave("body")
        if not any(tag in SILENT for tag, _ in self.open):
            self.parts.append((data, any(tag == "a" for tag, _ in self.open)))


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(re.sub(r"<[/!a-zA-Z][^<>]*$", "", html))  # a page may break off inside a tag
    reader.close()
    reader.finish()
    return reader.blocks


@lru_cache(maxsize=100_000)
def _place(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


@lru_cache(maxsize=100_000)
def _path_row(path: tuple[str, ...]) -> np.ndarray:
    row = np.zeros(PATH_SIZE, np.float32)
    row[[_place(name, PATH_SIZE) for name in (*path, ">".join(path[-2:]))]] = 1
    return row


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, length and share of links.

    A word's hash mixes its first and last byte and its length.
    """
    letters = np.frombuffer(("\n" + "\n".join(b.text for b in blocks) + "\n").encode("utf-8", "replace"), np.uint8).astype(np.int64)
    gaps = np.flatnonzero((letters == 32) | (letters == 10))  # blocks have no other white space in ASCII
    codes = (letters[gaps[:-1] + 1] * 31 + letters[gaps[1:] - 1] * 7 + np.diff(gaps)) % WORD_SIZE
    owner = np.cumsum(letters[gaps] == 10)[:-1] - 1
    heard = np.bincount(owner * WORD_SIZE + codes, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    rest = [(1, np.log1p(len(b.text)) / 8, b.linked) for b in blocks]
    share = 0.3 * heard / np.sqrt((heard**2).sum(1, keepdims=True))
    return np.concatenate([[_path_row(b.path) for b in blocks], share, rest], 1, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with a logistic output for every block."""

    def __init__(self, seed: int = 3):
        rng, inputs = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 3
        self.weights = {}
        for side in "fb":
            self.weights[f"{side}x"] = rng.normal(0, 0.1, (inputs, 4 * STATES)).astype(np.float32)
            self.weights[f"{side}h"] = rng.normal(0, 0.1, (STATES, 4 * STATES))
        self.weights["out"] = rng.normal(0, 0.1, 2 * STATES + 1)

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        drive, recur = x @ self.weights[f"{side}x"], self.weights[f"{side}h"]
        h = c = np.zeros((x.shape[1], STATES))
        out, past = np.zeros((*x.shape[:2], STATES)), []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            gates = drive[t] + h @ recur
            i, f, o = np.split(_sigmoid(gates[:, : 3 * STATES]), 3, axis=1)
            g, keep = np.tanh(gates[:, 3 * STATES :]), mask[t][:, None]
            fresh = (f * c + i * g) * keep
            past.append((t, h, c, i, f, o, g, np.tanh(fresh), keep))
            c, h = fresh, o * np.tanh(fresh) * keep
            out[t] = h
        return out, past

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probabilities by time and page; ``mask`` is 1 where a page has a block."""
        both = np.concatenate([self._run("f", x, mask)[0], self._run("b", x, mask)[0]], 2)
        return _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])

    def slopes(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss, by back-propagation through time."""
        runs = {side: self._run(side, x, mask) for side in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        error = (_sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1]) - y) * mask / mask.sum()
        found = {"out": np.append(np.einsum("tb,tbh->h", error, both), error.sum())}
        for n, side in enumerate("fb"):
            above = error[:, :, None] * self.weights["out"][n * STATES : (n + 1) * STATES]
            recur, drive = self.weights[f"{side}h"], np.zeros((*x.shape[:2], 4 * STATES))
            found[f"{side}h"], dh, dc = np.zeros(recur.shape), 0.0, 0.0
            for t, h, c, i, f, o, g, tanh_c, keep in reversed(runs[side][1]):
                dh = (dh + above[t]) * keep
                dc = (dc + dh * o * (1 - tanh_c**2)) * keep
                drive[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], 1)
                found[f"{side}h"] += h.T @ drive[t]
                dh, dc = drive[t] @ recur.T, dc * f
            found[f"{side}x"] = np.einsum("tbi,tbj->ij", x, drive, optimize=True)
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, by time, and where they have blocks."""
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), pages[0].shape[-1]), np.float32), np.zeros((longest, len(pages)))
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


# Made-up layouts for training: containers of main text and of everything else.
MAIN = (
    "article|main|main article|div.content|div.post|div.entry.content|section.article|div.article.body|article.post|div.story|body"
).split("|")
OTHER = (
    "nav ul|header|header nav ul|footer|footer ul|aside|aside ul|div.sidebar|div.sidebar ul|div.ad|div.ads|div.advert|div.banner|form|form.search|"
    "form.newsletter|div.cookie.notice|div.notice|div.menu ul|ul.menu|div.comments|section.comments|div.comments div.comment|ol.comments|div.comment|"
    "div.related ul|div.share|div.social|div.promo|div.sponsored|div.newsletter|div.header|div.footer|div.nav|div.popup|div.widget|div.breadcrumb|article.comment"
).split("|")
INSIDE = [k for k, o in enumerate(OTHER) if re.search(r"aside$|ad|banner|form|share|related|promo|newsletter|notice|sponsored|social", o)]


def example_pages(count: int, seed: int = 5) -> list[tuple[list[Block], list[int]]]:
    """Made-up pages as blocks with their labels."""
    rng = np.random.default_rng(seed)
    pool = ["".join(rng.choice(list("aeinorstlhdu"), rng.integers(1, 10))) for _ in range(3000)]

    def path(container: str, leaf: str) -> tuple[str, ...]:
        steps = f"html body {container}".replace("body body", "body").split()
        return tuple(n if k == 0 else f".{n}" for step in steps for k, n in enumerate(step.split("."))) + tuple(leaf.split())

    def say(words: int) -> str:
        return " ".join(pool[k] for k in rng.integers(0, len(pool), words))

    def other(container: str) -> Iterator[tuple[Block, int]]:
        leaf = "li" if container[-2:] in ("ul", "ol") else rng.choice(["", "", "p", "div", "h3"])
        for _ in range(rng.integers(1, 7) if leaf else 1):
            yield Block(path(container, leaf), say(rng.integers(1, 60 if rng.random() < 0.4 else 8)), float(rng.random() < 0.6)), 0

    pages = []
    for _ in range(count):
        around = lambda most: [b for k in rng.integers(0, len(OTHER), rng.integers(0, most)) for b in other(OTHER[k])]
        main, page = rng.choice(MAIN), around(5)
        for n in range(rng.integers(1, 15)):
            leaf = "h1" if n == 0 else rng.choice(["p", "p", "p", "p", "h2", "ul li", "blockquote", "pre", "td", ""])
            page.append((Block(path(main, leaf), say(rng.integers(1, 12 if rng.random() < 0.4 else 80)), float(rng.random() < 0.1) * 0.5), 1))
            if rng.random() < 0.08:
                page += other(f"{main} {OTHER[rng.choice(INSIDE)]}")
        page += around(5)
        pages.append(([b for b, _ in page], [y for _, y in page]))
    return pages


def train_labeller(count: int = 800, rounds: int = 7, together: int = 50) -> Labeller:
    """Fit a labeller to made-up pages with Adam."""
    pages = [(features(blocks), np.array(y)) for blocks, y in example_pages(count)]
    model, rng, turn = Labeller(), np.random.default_rng(11), 0
    mean, square = ({k: np.zeros(w.shape) for k, w in model.weights.items()} for _ in range(2))
    for _ in range(rounds):
        order = rng.permutation(count)
        for first in range(0, count, together):
            chosen = [pages[k] for k in order[first : first + together]]
            x, mask = padded([p for p, _ in chosen])
            y = padded([p[:, None] for _, p in chosen])[0][:, :, 0]
            turn += 1
            for k, slope in model.slopes(x, mask, y).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                step = (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-8)
                model.weights[k] -= (0.02 * step).astype(model.weights[k].dtype)
    return model


@lru_cache(maxsize=1)
def default_labeller() -> Labeller:
    return train_labeller()


def main_texts(pages: list[str], model: Labeller, together: int = 200) -> list[str]:
    """The blocks that the labeller takes for main text, in page order, one per line."""
    blocks = [read_blocks(html) for html in pages]
    found = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    for first in range(0, len(order), together):
        part = order[first : first + together]
        chance = model.predict(*padded([features(blocks[k]) for k in part]))
        for n, k in enumerate(part):
            found[k] = "\n".join(b.text for b, p in zip(blocks[k], chance[:, n]) if p >= 0.5)
    return found


def extract_text(pages: DataFrame, model: Labeller | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each page's id, url, main text and its length in code points.

    A NULL, empty or textless page has an empty text.  Ids and urls are passed on as they are,
    NULL or repeated; an empty table gives an empty result.
    """
    model = model or default_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = main_texts(part.column("html").to_pylist(), model)
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), plain(F.col(html_col)).alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
