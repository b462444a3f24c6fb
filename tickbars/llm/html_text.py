"""Extract the main text of web pages by wrappers inferred from each host's own pages.

A host may use several templates.  Pages belong to the same one if their text lies
in the same sections, and each template has its own wrapper.

A wrapper is a regular expression without alternatives over a page's tags and
text slots.  It starts as one page's token stream, in which runs of equal
neighbours fold into a repeated group; then the template's other streams are
aligned with it one after another, and what only some have becomes optional.
Text that stands in the same place on every page of a template is part of the wrapper
too; only text that differs is a slot.  The slots of the finished wrapper that belong to
the article give the text.

Only distinct token streams are aligned, in parts that are merged at the end,
so a host with most of the pages is no single task's work.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import reduce
from itertools import chain
from operator import add

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a template's distinct token streams that are aligned at the same time, and of its pages in the last join.
PARTS = 32
SLOT = "#text"
#: A template's own texts are at most this share of what its pages say.
MOST_FIXED = 0.25
#: Fewer pages than this may have a text in common by chance.
LEAST_PAGES = 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|</?[a-z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track".split())
#: Opening one of these ends an open one of the same kind.
_SELF_ENDING = set("p li dt dd tr td th option".split())

#: Elements, and words of class, id or role, that mark parts of a page other than its article.
ASIDE_TAGS = set("nav header footer aside form menu dialog head".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "form header login masthead menu menubar modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}
#: Elements that lay out a page; others, such as lists and quotes, come with its text.
SECTION_TAGS = {"article", "div", "main", "section", "td"}
MAIN_WORDS = set("article articlebody content entry main post story".split())


def text_slots(page: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The open elements and the text of each block, in page order; an element is its tag with its names' words."""
    path: list[str] = []
    block: list[str] = []
    at = 0
    page = page or ""
    for match in [*_TOKEN.finditer(page), None]:
        block.append(page[at : match.start() if match else len(page)])
        if match:
            at = match.end()
            tag = (match[3] or "").lower()
            if tag in _INLINE or not tag:
                continue
        if text := " ".join(html.unescape("".join(block)).split()):
            yield tuple(path), text
        block = []
        if not match or tag in _VOID:
            continue
        if match[2]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth].split(".")[0] == tag:
                    del path[depth:]
                    break
        else:
            if tag in _SELF_ENDING and path and path[-1].split(".")[0] == tag:
                path.pop()
            names = re.findall(r"[a-z]+", " ".join(map("".join, _NAMED.findall(match[4] or ""))).lower())
            path.append(".".join([tag, *dict.fromkeys(names)]))


def token_stream(slots: list[tuple[tuple[str, ...], str]]) -> list:
    """Opening and closing tags around the text slots, with repeats folded."""
    out, before = [], ()
    for path, _ in slots:
        same = next((i for i, (a, b) in enumerate(zip(before, path)) if a != b), min(len(before), len(path)))
        if same == len(path) == len(before) and path:
            same -= 1  # another element of the same kind
        out += [f"/{element}" for element in reversed(before[same:])] + [*path[same:], SLOT]
        before = path
    return fold([*out, *(f"/{element}" for element in reversed(before))])


def fold(tokens: list, longest: int = 8) -> list:
    """Replace runs of equal neighbouring sequences by one repeated group."""
    out: list = []
    for token in tokens:
        out.append(token)
        for size in range(1, longest + 1):
            last = out[-size:]
            if len(out) > size and out[-size - 1] == ["+", last]:
                del out[-size:]
                break
            if len(out) >= 2 * size and out[-2 * size : -size] == last and (size > 1 or token != SLOT):
                out[-2 * size :] = [["+", last]]
                break
    return out


def align(wrapper: list, stream: list) -> list:
    """The wrapper that also matches ``stream``: what only one of them has becomes optional."""
    bare = [json.dumps(token[1] if token[0] == "?" else [token]) for token in wrapper]
    other = [json.dumps(token[1] if token[0] == "?" else [token]) for token in stream]
    out: list = []
    for kind, a, b, c, d in SequenceMatcher(None, bare, other, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [one if one[0] == "?" else two for one, two in zip(wrapper[a:b], stream[c:d])]
        else:
            for part in (wrapper[a:b], stream[c:d]):
                out += [token if token[0] == "?" else ["?", [token]] for token in part]
    return out


def slot_paths(wrapper: list, path: list[str] | None = None) -> Iterator[tuple[str, ...]]:
    """The open elements at each text slot of a wrapper, groups included."""
    path = [] if path is None else path
    for token in wrapper:
        if isinstance(token, list):
            yield from slot_paths(token[1], path)
        elif token == SLOT:
            yield tuple(path)
        elif token.startswith("/"):
            if token[1:] in path:
                del path[len(path) - 1 - path[::-1].index(token[1:]) :]
        else:
            path.append(token)


def _is_aside(path: tuple[str, ...]) -> bool:
    in_main = False
    for element in path:
        tag, *names = element.split(".")
        if (tag in ASIDE_TAGS and not (in_main and tag == "header")) or (ASIDE_WORDS.intersection(names) and tag not in ("html", "body")):
            return True
        in_main |= tag in MAIN_TAGS
    return False


def main_slots(wrapper: list, sizes: dict[tuple[str, ...], int]) -> set[tuple[str, ...]]:
    """The wrapper's slots that hold the article.

    They lie in an element marked as such, or else in the one that directly holds the most text.  Marked elements with
    less text than another one beside them are previews of other articles.
    """
    slots = {path for path in slot_paths(wrapper) if not _is_aside(path)} | {path for path in sizes if not _is_aside(path)}
    for marks in (lambda tag, names: tag == "article" or "articlebody" in names, lambda tag, names: tag == "main" or "main" in names):
        marked = {path for path in slots if any(marks(*(e.split(".")[0], e.split(".")[1:])) for e in path)}
        beside: dict[tuple[str, ...], int] = {}
        for path in slots - marked:
            beside[path[:-1]] = beside.get(path[:-1], 0) + sizes.get(path, 0)
        if marked and sum(sizes.get(path, 0) for path in marked) >= max(beside.values(), default=0):
            return marked
        slots -= marked
    held: dict[tuple[str, ...], int] = {}
    for path in slots:
        held[path[:-1]] = held.get(path[:-1], 0) + sizes.get(path, 0) * (2 if MAIN_WORDS.intersection(".".join(path).split(".")) else 1)
    best = max(held, key=lambda path: (held[path], path), default=())
    return {path for path in slots if path[: len(best)] == best}


def template_of(paths: Iterable[tuple[str, ...]]) -> str:
    """The sections of a page that hold text, which pages of the same template share."""
    sections = {path[: i + 1] for path in paths if not _is_aside(path) for i, e in enumerate(path) if e.split(".")[0] in SECTION_TAGS}
    return " ".join(sorted(map("/".join, sections)))


@dataclass
class PageTexts:
    """What some pages of one template say outside its asides: number of pages, characters in all, and the texts that every page has.

    A text is named by the hash of its place and itself, as ``text_key`` gives it in Spark, and has its length.
    """

    pages: int
    characters: int
    shared: dict[str, int]

    @classmethod
    def of(cls, slots: list[tuple[tuple[str, ...], str]]) -> PageTexts:
        texts = {_text_key("/".join(path), text): len(text) for path, text in slots if not _is_aside(path)}
        return cls(1, sum(texts.values()), texts)

    def __add__(self, other: PageTexts) -> PageTexts:
        both = {key: size for key, size in self.shared.items() if key in other.shared}
        return PageTexts(self.pages + other.pages, self.characters + other.characters, both)

    def fixed(self) -> list[int]:
        """The shared texts if they belong to the template; where they are most of a page, the pages are copies of one article."""
        few = sum(self.shared.values()) * self.pages <= MOST_FIXED * self.characters
        return sorted(map(int, self.shared)) if few and self.pages >= LEAST_PAGES else []

    def dump(self) -> str:
        return json.dumps([self.pages, self.characters, self.shared])


def _text_key(path: str, text: str) -> str:
    value = xxhash.xxh64_intdigest(text.encode(), xxhash.xxh64_intdigest(path.encode(), 42))
    return str(value - (value >> 63 << 64))


def text_key(path: Column, text: Column) -> Column:
    """Names a text at its place."""
    return F.xxhash64(path, text)


def _merge(parts: Iterator[tuple[list, dict[tuple[str, ...], int]]]) -> tuple[list, dict[tuple[str, ...], int]]:
    """One wrapper for all streams, and the summed sizes.

    Only wrappers of equally many streams are aligned, up to the last steps: a stream would otherwise be held against
    all that came before it, at a cost that grows with the square of their number.
    """
    merged: list[tuple[int, list]] = []
    sizes, last = {}, None
    for stream, own in parts:
        if stream != last:
            streams, wrapper, last = 1, stream, stream
            while merged and merged[-1][0] == streams:
                streams, wrapper = 2 * streams, align(merged.pop()[1], wrapper)
            merged.append((streams, wrapper))
        for path, size in own.items():
            sizes[path] = sizes.get(path, 0) + size
    wrappers = [wrapper for _, wrapper in reversed(merged)]
    return reduce(lambda later, earlier: align(earlier, later), wrappers) if wrappers else [], sizes


def _dump(wrapper: list, sizes: dict[tuple[str, ...], int]) -> str:
    return json.dumps([wrapper, [[path, size] for path, size in sorted(sizes.items())]])


def _load(text: str) -> tuple[list, dict[tuple[str, ...], int]]:
    wrapper, sizes = json.loads(text)
    return wrapper, {tuple(path): size for path, size in sizes}


def host_of(url):
    """The host of a URL column, in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host, template, ``wrapper`` as JSON, ``slots``, the paths of its main slots, and ``fixed``, the keys of the template's own texts."""

    names = ["host", "template", "stream", "places", "sizes", "texts"]

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # folding hides how deep elements are nested, so pages with the same stream can have text in different places
            found: dict[tuple[str, ...], tuple[str, PageTexts]] = {}
            for host, page in zip(batch.column("host"), batch.column("html")):
                slots = list(text_slots(page.as_py()))
                sizes: dict[tuple[str, ...], int] = {}
                for path, text in slots:
                    sizes[path] = sizes.get(path, 0) + len(text)
                key = host.as_py(), template_of(sizes), json.dumps(token_stream(slots)), json.dumps(sorted(sizes))
                own = _dump([], sizes), PageTexts.of(slots)
                before = found.get(key)
                found[key] = (max(before[0], own[0]), before[1] + own[1]) if before else own
            rows = [(*key, sizes, texts.dump()) for key, (sizes, texts) in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in (zip(*rows) if rows else [()] * len(names))], names)

    rows = pages.select(host_of("url").alias("host"), "html").mapInArrow(streams, ", ".join(f"{name} string" for name in names))
    rows = rows.withColumn("template", F.xxhash64("template"))
    seen = rows.groupBy("host", "template", "stream", "places").agg(F.max("sizes").alias("sizes"), F.collect_list("texts").alias("texts"))

    def common(texts: Iterable[str]) -> str:
        return reduce(add, (PageTexts(*json.loads(text)) for text in texts)).dump()

    def part(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["stream", "places"])
        merged = _merge((json.loads(stream), _load(sizes)[1]) for stream, sizes in zip(rows["stream"], rows["sizes"]))
        return rows[["host", "template", "part"]].iloc[:1].assign(partial=[_dump(*merged)], texts=[common(chain.from_iterable(rows["texts"]))])

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper, sizes = _merge(map(_load, rows.sort_values("part")["partial"]))
        slots = sorted(map("/".join, main_slots(wrapper, sizes)))
        fixed = PageTexts(*json.loads(common(rows["texts"]))).fixed()
        return rows[["host", "template"]].iloc[:1].assign(wrapper=[json.dumps(wrapper)], slots=[slots], fixed=[fixed])

    parted = seen.withColumn("part", F.pmod(F.hash("stream"), F.lit(PARTS)))
    partial = parted.groupBy("host", "template", "part").applyInPandas(part, "host string, template bigint, part int, partial string, texts string")
    return partial.groupBy("host", "template").applyInPandas(whole, "host string, template bigint, wrapper string, slots array<string>, fixed array<bigint>")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the article's blocks joined by one space; empty for a page without one or without html."""

    def parse(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages:
            slots = list(text_slots(page.as_py()))
            blocks = [{"path": "/".join(path), "text": text} for path, text in slots]
            rows.append({"template": template_of({path for path, _ in slots}), "blocks": blocks})
        block = pa.struct([("path", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("template", pa.string()), ("blocks", pa.list_(block))]))

    wrappers = infer_wrappers(pages).select("host", "template", "slots", "fixed", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    parsed = F.arrow_udf(parse, "struct<template: string, blocks: array<struct<path: string, text: string>>>")("html")
    rows = pages.select("page_id", "url", host_of("url").alias("host"), F.pmod(F.hash("page_id", "url"), F.lit(PARTS)).alias("part"), parsed.alias("p"))
    rows = rows.select("page_id", "url", "host", "part", F.xxhash64("p.template").alias("template"), "p.blocks")
    joined = rows.join(wrappers.hint("shuffle_hash"), ["host", "template", "part"])
    main = F.filter("blocks", lambda b: F.array_contains("slots", b["path"]) & ~F.array_contains("fixed", text_key(b["path"], b["text"])))
    return joined.select("page_id", "url", F.array_join(F.transform(main, lambda block: block["text"]), " ").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
