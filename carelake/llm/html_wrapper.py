"""Main text of web pages by inferring the template that the pages of a host share.

Every page is read as a nested stream of block elements and texts. The streams of one host are
aligned with each other step by step: what matches is merged, neighbouring blocks of the same kind
fold into one repeated group, what only some pages have becomes optional, and texts that differ
become slots. The result is the host's wrapper, an expression without alternatives that covers all
its pages. It says where the host keeps its main text and which texts are part of the template.

Wrappers merge in any order, so each task first merges the pages that it holds, and the shuffle
carries one small wrapper for each host and task, also for a host with a third of all pages.
"""

from __future__ import annotations

import html as entities
import json
import os.path
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.url_filter import url_host
from carelake.sources.storage import Scratch

#: A comment, a tag, a declaration or a stretch of text. Nothing is read twice, whatever isn't closed.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>?"
    r"|<[!?][^>]*+>?|[^<]++|<", re.S)
NAMED = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content isn't shown as text. The first ones reach to the end if nothing ends them.
RAW = {"script", "style", "title", "textarea", "iframe"}
HIDDEN = RAW | {"noscript", "template", "svg", "select"}

#: Elements that stand for a block of their own; all others are part of the running text.
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p "
             "pre section summary table tbody td tfoot th thead tr ul button label".split())
#: Blocks that end where one of these begins; a paragraph ends before any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements, and words in class, id or role, that mark what isn't the article's own text.
SIDE_ELEMENTS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "header"}
SIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo promotion related respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
MAIN_WORDS = {"article", "main", "content", "post", "entry", "story"}

#: Words of SIDE_WORDS that also name the layout of a whole page, as in "sidebar-left".
LAYOUT_WORDS = {"banner", "cookie", "cookies", "footer", "menu", "nav", "navbar", "sidebar",
                "toolbar", "widget"}
#: A class like "has-sidebar" says what stands elsewhere.
MODIFIERS = {"has", "no", "with", "without"}

#: Words that may also be what an article is about. There they mark a side block only beside words
#: for parts of a page: "social-links", not "social-science".
TOPIC_WORDS = {"banner", "comment", "comments", "consent", "menu", "navigation", "notice",
               "promotion", "related", "respond", "share", "social"}
PART_WORDS = set(
    "area articles bar block bottom box button buttons container count form group icon icons inline "
    "inner item items left link links list news pages posts right section site slot stories "
    "text thread title top unit wrap wrapper".split())

#: Blocks nested deeper than DEPTH count as parts of the block there, as in browsers. More than
#: MOST_KIDS blocks in a row are told apart by their kind, not their place, and the rarest not at all.
DEPTH, MOST_KIDS = 60, 200

#: Outside marked articles, a text that so large a part of a host's pages share belongs to the
#: template. Fewer than FEW_PAGES may just be copies of one article: there, a template is at most
#: half of all text, and on LEAST_PAGES or more.
NEARLY_ALL, FEW_PAGES, LEAST_PAGES = 0.8, 10, 3


def _label(name: str, attributes: str) -> str:
    """An element's kind: its name and its classes, id and role, like div.post-body.wide."""
    named = ("".join(found).lower().split() for found in NAMED.findall(attributes))
    marks = ("-".join(re.findall("[a-z]+", mark)) for marks in named for mark in marks)
    return ".".join([name, *dict.fromkeys(filter(None, marks))])


def _words(label: str) -> set[str]:
    return set(re.split("[.-]", label)[1:])


def read_blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The texts of a page in order, each with the labels of the blocks around it."""
    page, at = page or "", 0
    names, path, parts, opened, unclosed = [], [], [], Counter(), set()

    def text() -> str:
        joined = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        return joined

    def close() -> str:
        path.pop()
        opened[names[-1]] -= 1
        return names.pop()

    while token := TOKEN.match(page, at):
        at = token.end()
        name = (token[2] or "").lower()
        if name in BLOCKS:
            if found := text():
                yield tuple(path[:DEPTH]), found
            if token[1]:
                while opened[name] and close() != name:
                    pass
            else:
                ended = ENDED_BY.get(name, set())
                while names and (names[-1] == "p" or names[-1] in HEADINGS and name in HEADINGS
                                 or names[-1] in ended):
                    close()
                names.append(name)
                path.append(_label(name, token[3]))
                opened[name] += 1
        elif name in HIDDEN:
            if not (token[1] or name in unclosed or name == "svg" and token[3].endswith("/")):
                end = re.compile(rf"</{name}\b[^>]*+>?", re.I).search(page, at)
                if end:
                    at = end.end()
                elif name in RAW:
                    break
                else:
                    unclosed.add(name)
        elif name in ("br", "hr"):
            parts.append(" ")
        elif not name and token[0][:2] not in ("<!", "<?"):
            parts.append(token[0])
    if found := text():
        yield tuple(path[:DEPTH]), found


def _parse(page: str | None) -> tuple[dict, list[tuple[tuple[str, ...], str, dict]]]:
    """A page's wrapper, and its texts in order with their path and their node in the wrapper."""
    root, blocks = _node("", 0), []
    for path, text in read_blocks(page):
        node = root
        for label in path:
            if not node["kids"] or node["kids"][-1]["label"] != label:
                node["kids"].append(_node(label, 1))
            node = node["kids"][-1]
        node["size"] += len(text)
        joined = text if node["text"] is None else f"{node['text']}\n\n{text}"
        node["text"] = joined if len(joined) <= 200 else f"#{zlib.crc32(joined.encode()):08x}"
        node["votes"] = 1
        blocks.append((path, text, node))
    root["pages"] = int(bool(blocks))
    return root, blocks


def page_wrapper(page: str | None) -> dict:
    """One page as a wrapper; neighbours of the same kind are already folded into groups.

    A page without text counts as no page.
    """
    return _bounded(_parse(page)[0])


def _node(label: str, pages: int) -> dict:
    """text: what most pages have there (long ones hashed), None without.

    votes: how many more pages have this text than were set off against it by other texts.
    """
    return {"label": label, "pages": pages, "size": 0, "text": None, "votes": 0, "kids": []}


def align(a: dict, b: dict) -> dict:
    """The wrapper that covers what either of two wrappers covers."""
    merged = _node(a["label"], a["pages"] + b["pages"])
    merged["size"] = a["size"] + b["size"]
    more, less = (a, b) if a["votes"] >= b["votes"] else (b, a)
    merged["text"] = more["text"]
    merged["votes"] = more["votes"] + less["votes"] * (1 if more["text"] == less["text"] else -1)
    names = [[kid["label"] for kid in side["kids"]] for side in (a, b)]
    at = 0, 0
    for i, j, size in SequenceMatcher(None, *names, autojunk=False).get_matching_blocks():
        merged["kids"] += a["kids"][at[0]:i] + b["kids"][at[1]:j]  # optional: fewer pages
        merged["kids"] += map(align, a["kids"][i:i + size], b["kids"][j:j + size])
        at = i + size, j + size
    merged["kids"] = _folded(merged["kids"])
    return merged


def _folded(kids: list[dict]) -> list[dict]:
    """Neighbours of the same kind as one repeated group."""
    folded = []
    for kid in kids:
        if folded and folded[-1]["label"] == kid["label"]:
            pages = max(folded[-1]["pages"], kid["pages"])
            folded[-1] = align(folded[-1], kid) | {"pages": pages}
        else:
            folded.append(kid)
    return _few(folded)


def _few(kids: list[dict]) -> list[dict]:
    """At most MOST_KIDS blocks; if there are more, one for each kind and one for all rare kinds."""
    if len(kids) <= MOST_KIDS:
        return kids
    kinds: dict[str, dict] = {}
    for kid in kids:
        known = kinds.get(kid["label"])
        kinds[kid["label"]] = align(known, kid) if known else kid
    ranked = sorted(kinds.values(), key=lambda k: (k["label"] == "", -k["pages"], k["label"]))
    kept, rare = ranked[:MOST_KIDS - 1], ranked[MOST_KIDS - 1:]
    others = [_node("", 0) | {"size": sum(map(_size, rare))}] if rare else []
    return sorted(kept, key=lambda k: k["label"]) + others


def _size(node: dict) -> int:
    return node["size"] + sum(map(_size, node["kids"]))


def _bounded(node: dict) -> dict:
    """A page's wrapper with few blocks in a row on every level."""
    return node | {"kids": _few([_bounded(kid) for kid in node["kids"]])}


@lru_cache(10_000)
def _names_side(label: str, around: bool, inside: bool) -> bool:
    """Whether a class, id or role names a side block.

    around: the block holds all articles of the page; inside: it is part of an article.
    """
    if MAIN_WORDS & _words(label):
        return False
    for mark in label.split(".")[1:]:
        words = mark.split("-")
        found = SIDE_WORDS.intersection(words)
        if around:
            found -= LAYOUT_WORDS
        if inside and not SIDE_WORDS | PART_WORDS >= set(words):
            found -= TOPIC_WORDS
        if found and words[0] not in MODIFIERS:
            return True
    return False


def _is_side(path: tuple[str, ...], layout: tuple[str, ...] = ()) -> bool:
    """Whether a block lies in a menu, header, advert or the like."""
    main, article, around = False, False, True
    for at, label in enumerate(path):
        name = label.split(".", 1)[0]
        around = around and layout[at:at + 1] == (label,)
        if name in ("html", "body"):
            continue
        if name in SIDE_ELEMENTS and not (name == "header" and main):
            return True
        if _names_side(label, around, article):
            return True
        main = main or name in ("article", "main")
        article = article or name == "article"
    return False


def _layout(paths: Iterable[tuple[str, ...]]) -> tuple[str, ...]:
    """The blocks around everything marked as an article, where a page has article elements."""
    parents, elements = set(), False
    for path in paths:
        for at, label in enumerate(path):
            name = label.split(".", 1)[0]
            if name in SIDE_ELEMENTS or _names_side(label, True, False):
                break
            if _is_marked(label) and not SIDE_WORDS & _words(label):
                parents.add(path[:at])
                elements = elements or name in ("article", "main")
                break
    return os.path.commonprefix(list(parents)) if elements else ()


def _is_marked(label: str) -> bool:
    """Whether a block is marked as an article or a part of one."""
    name = label.split(".", 1)[0]
    return name in ("article", "main") or (
        name not in ("html", "body") and bool(MAIN_WORDS & _words(label)))


def _text_paths(node: dict, path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    if node["size"]:
        yield path
    for kid in node["kids"]:
        yield from _text_paths(kid, (*path, kid["label"]))


def main_region(wrapper: dict) -> dict:
    """Where the host's articles stand, and the template's texts there.

    The region is the path to the closest block around all that is marked as an article, the
    headings beside it and main headings anywhere. Texts in marked blocks are never the template's.
    """
    marked, headings, texts, rare = [], [], [], []
    layout = _layout(_text_paths(wrapper))

    def visit(node: dict, path: tuple[str, ...], inside: bool) -> int:
        if _is_side(path, layout):
            return 0
        label = path[-1] if path else ""
        if path and not label:  # rare kinds of blocks: the region may not end beside them
            rare.append(path)
            return node["size"]
        own_mark = _is_marked(label)
        clean = inside or own_mark and not SIDE_WORDS & _words(label)
        size = node["size"] + sum(
            visit(kid, (*path, kid["label"]), clean) for kid in node["kids"])
        if size and own_mark:
            marked.append(path)
        if size and label.split(".")[0] in HEADINGS:
            headings.append(path)
        if node["size"]:
            texts.append((path, node, clean))
        return size

    total, pages = visit(wrapper, (), False), wrapper["pages"]
    around = {path[:n] for path in marked for n in range(len(path))}
    beside = [h for h in headings if h[:-1] in around or h[-1].split(".")[0] == "h1"]
    region = os.path.commonprefix(marked + beside + rare) if marked else ()
    shared = [(path, node) for path, node, clean in texts
              if not clean and node["votes"] >= max(LEAST_PAGES, NEARLY_ALL * pages)]
    copies = pages < FEW_PAGES and 2 * sum(node["size"] for _, node in shared) > total
    template = [] if copies else [[*path, node["text"]] for path, node in shared]
    return {"region": region, "template": template}


def main_text(page: str | None, region: dict) -> str:
    """The page's own blocks in its host's main region, without those of the template.

    A page that lacks the region is read as a whole, menus and the like left out. A page that has
    nothing but texts of the template keeps them.
    """
    blocks = _parse(page)[1]
    paths = {path for path, _, _ in blocks}
    layout = _layout(paths)
    side = {path for path in paths if _is_side(path, layout)}
    blocks = [block for block in blocks if block[0] not in side]
    start = tuple(region["region"])
    inside = [b for b in blocks if b[0][:len(start)] == start] or blocks
    template = {tuple(t) for t in region["template"]}
    own = [b for b in inside if (*b[0], b[2]["text"]) not in template] or inside
    return "\n\n".join(text for _, text, _ in own)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and region (JSON) for every host, from all its pages."""
    def merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, dict] = {}
        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                own = page_wrapper(page)
                wrappers[host] = align(wrappers[host], own) if host in wrappers else own
            if len(wrappers) > 10_000:
                yield _rows(wrappers)
                wrappers = {}
        yield _rows(wrappers)

    def merge_group(group: pd.DataFrame) -> pd.DataFrame:
        wrapper, *others = map(json.loads, group["wrapper"])
        for other in others:
            wrapper = align(wrapper, other)
        return pd.DataFrame({"host": group["host"][:1], "wrapper": json.dumps(wrapper)})

    def region(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: json.dumps(main_region(json.loads(w))))

    schema = "host string, wrapper string"
    part = (F.spark_partition_id() % 64).alias("part")
    merged = (pages.select(url_host(F.col("url")).alias("host"), "html")
              .mapInArrow(merge_pages, schema).select("*", part)
              .groupBy("host", "part").applyInPandas(merge_group, schema)
              .groupBy("host").applyInPandas(merge_group, schema))
    return merged.select("host", F.pandas_udf(region, "string")("wrapper").alias("region"))


def _rows(wrappers: dict[str, dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(wrappers.keys(), pa.string()),
         pa.array(map(json.dumps, wrappers.values()), pa.string())], ["host", "wrapper"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every page.

    Blocks are joined by an empty line. NULL or empty html gives an empty text; pages whose URL
    has no host share a wrapper of their own.
    """
    regions = Scratch(pages.sparkSession).keep(infer_wrappers(pages), "regions")
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, region = batch.column("html").to_pylist(), batch.column("region").to_pylist()
            texts = pa.array(map(main_text, html, map(json.loads, region)), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    found = (pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
             .join(regions, "host").select("page_id", "url", "html", "region"))
    return found.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn(
        "n_chars", F.char_length("text").cast("long"))
