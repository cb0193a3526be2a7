"""The main text of web pages, without menus, adverts, forms and other parts around it.

A page becomes a flat list of text blocks. A decision tree keeps or drops each
block by its number of words and share of linked words, those of the blocks before
and after it, and its place: inside the part that the page marks as its article,
inside a part marked as something else, or in neither. The tree is trained on
the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import texts_of

ARTICLE, MAIN, UNMARKED, FORM, BESIDE = 2, 1, 0, -1, -2

#: Blocks of made-up pages in page order, one page per line: place (in: the marked article, out: another marked
#: part, or outside the page's article; any: the page marks neither), words, linked words, and * for main text.
LABELLED_BLOCKS = """
out 1 1, out 1 1, out 2 2, out 8 0, in 9 0 *, in 60 0 *, in 3 0 *, in 140 4 *, in 1 0 *, in 22 0 *, out 12 0
out 5 5, out 40 0, in 5 0 *, in 2 0 *, in 1 0 *, in 7 0 *, out 30 3, out 90 0, out 4 4
in 1 0 *, out 9 1
out 2 2, in 12 0 *, in 300 12 *, in 6 6 *, in 80 2 *, out 6 0, out 45 0, out 11 2
in 4 4 *, in 30 1 *, in 2 2 *, in 1 1 *, out 1 1, out 150 0
out 1 1, in 2 0 *, in 40 0 *, out 3 3, in 1 0 *, in 3 0 *, out 2 2, in 2 0 *, in 1 0 *, out 6 6, in 3 0 *
out 4 4, in 1 0 *, in 2 0 *, in 5 5 *, in 2 0 *, out 25 0, in 3 1 *, in 1 0 *, out 8 8
out 300 0, in 3 0 *, in 4 0 *, out 200 0, in 15 0 *, out 1 0
any 1 1, any 2 2, any 1 1, any 3 3, any 8 0 *, any 55 1 *, any 70 0 *, any 12 0 *, any 41 3 *, any 5 3, any 6 4, any 9 2
any 3 3, any 3 3, any 4 4, any 6 0 *, any 120 0 *, any 35 0 *, any 90 6 *, any 2 2, any 2 2, any 1 1
any 2 2, any 10 0 *, any 25 0 *, any 31 2 *, any 18 0 *, any 64 0 *, any 7 5, any 3 3
any 80 0 *, any 16 0 *, any 44 0 *
any 1 1, any 5 5, any 5 5, any 7 7, any 4 4, any 6 6, any 3 2, any 2 0
any 14 0 *
any 2 0 *
any 1 1, any 1 1, any 2 0, any 1 1, any 4 4, any 3 0, any 2 2
"""

FEATURES = ("place", "words", "linked", "words_before", "linked_before", "words_after", "linked_after")

# Tags that run on within a line of text; every other tag starts a new block.
_INLINE = frozenset("""a abbr acronym area b bdi bdo big br cite code data del dfn em font i img input ins kbd label map mark
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
# Tags whose content is no text of the page.
_SKIPPED = frozenset("""script style noscript template title textarea select button iframe object svg canvas audio video
    noframes noembed""".split())
# Tags that hold others and are closed where they end.
_PARTS = frozenset("""div section article main nav aside header footer form menu dialog ul ol dl table tbody tr td th
    blockquote figure fieldset details center body""".split())
_BESIDE_TAGS = frozenset("nav aside footer menu dialog".split())
_BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
# Words in class names and ids that name parts beside the main text.
_BESIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav
    navbar navigation breadcrumb breadcrumbs masthead header footer sidebar aside widget cookie cookies consent gdpr notice
    notices notification alert disclaimer popup modal overlay newsletter subscribe subscription signup login share sharing
    social comment comments commentlist disqus respond replies related recommended pagination pager toolbar copyright""".split())
_ARTICLE_NAMES = re.compile(r"(?i)^(article|story|post|entry)[-_]?(body|content|text)?$")

_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z) | <[!?][^>]*>? | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>
                      | </?[a-zA-Z][^>]*\Z""",
                  re.S | re.X)
_ATTRIBUTE = re.compile(r"""(?i)(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _place(tag: str, attributes: str, around: int) -> int:
    """The place of what a tag holds, given the place around it."""
    if around == BESIDE or tag in _BESIDE_TAGS or (tag == "header" and around < MAIN):
        return BESIDE
    place = {"article": ARTICLE, "main": max(MAIN, around), "form": FORM if around < MAIN else around}.get(tag, around)
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        for name in "".join(values).split():
            if key.lower() == "role":
                if name in _BESIDE_ROLES:
                    return BESIDE
                place = {"article": ARTICLE, "main": max(MAIN, place)}.get(name, place)
            elif name == "articleBody" or _ARTICLE_NAMES.match(name):
                place = ARTICLE
            elif tag != "body":
                parts = [p.lower() for p in _NAME_PARTS.findall(name)]
                if parts and parts[0] not in ("has", "with", "no", "is") and not _BESIDE_NAMES.isdisjoint(parts):
                    if parts[-1] == "header" and (around >= MAIN or parts[0] in ("article", "story", "post", "entry")):
                        continue  # an article's own header holds its heading
                    return BESIDE
    return place


def text_blocks(page: str | None) -> list[tuple[str, int, int, int]]:
    """Text, words, linked words and place of each block of a page, in page order."""
    page = page or ""
    blocks: list[list] = []
    held: list[str] = []
    parts: list[tuple[str, int]] = [("", UNMARKED)]
    linked = at = 0
    in_link, place = False, UNMARKED

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append([text, words, min(linked, words), place])
        held.clear()
        linked = 0

    while True:
        found = _TAG.search(page, at)
        run = page[at:found.start() if found else len(page)]
        held.append(run)
        if in_link:
            linked += len(run.split())
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag == "a":
            in_link = not ends
        elif tag in ("br", "input"):
            held.append(" ")
        elif tag in _SKIPPED:
            if not ends:
                rest = re.compile(rf"(?i)</{tag}\b[^>]*>").search(page, at)
                at = rest.end() if rest else len(page)
        elif tag not in _INLINE:
            close()
            if tag in _PARTS and not ends:
                parts.append((tag, _place(tag, found[3], parts[-1][1])))
            elif ends and any(tag == part for part, _ in parts):
                while parts.pop()[0] != tag:
                    pass
            place = parts[-1][1] if ends or tag in _PARTS else _place(tag, found[3], parts[-1][1])
    close()
    best = max((b[3] for b in blocks), default=UNMARKED)
    return [(text, words, links, 1 if place == best > UNMARKED else 0 if place == best == UNMARKED else -1)
            for text, words, links, place in blocks]


def _labelled(spark: SparkSession) -> DataFrame:
    """The labelled table: ``blocks`` of each page with ``keep``."""
    places = {"in": 1, "any": 0, "out": -1}
    pages = [[(places[p], int(words), int(linked), float(bool(star))) for p, words, linked, *star in (
        block.split() for block in line.split(","))] for line in LABELLED_BLOCKS.strip().splitlines()]
    return spark.createDataFrame([(p,) for p in pages], "blocks array<struct<place int, words int, linked int, keep double>>")


def _with_features(*more: str) -> Column:
    """``blocks`` with each block's features and its own fields ``more``; linked words as a share."""
    def of(block: str, suffix: str) -> str:
        return (f"coalesce({block}.words, 0D) AS words{suffix}, "
                f"coalesce({block}.linked / {block}.words, 0D) AS linked{suffix}")
    return F.expr(f"""transform(blocks, (b, i) -> struct(CAST(b.place AS DOUBLE) AS place, {of('b', '')},
        {of('get(blocks, i - 1)', '_before')}, {of('get(blocks, i + 1)', '_after')}, {', '.join(f'b.{m} AS {m}' for m in more)}))""")


def learn_blocks(labelled: DataFrame) -> str:
    """SQL that tells for a block ``b`` with features whether it is main text (1.0) or not (0.0)."""
    rows = labelled.select(F.inline(_with_features("keep")))
    tree = DecisionTreeClassifier(labelCol="keep", maxDepth=5, maxBins=64, seed=1).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
    lines = iter(tree.toDebugString.strip().splitlines()[1:])

    def branch() -> str:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return line.split()[1]
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = branch()
        next(lines)  # the opposite condition
        return f"CASE WHEN b.{FEATURES[int(feature)]} <= {limit} THEN {low} ELSE {branch()} END"

    return branch()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("words", pa.int32()), ("linked", pa.int32()), ("place", pa.int32())]))
    names = ("text", "words", "linked", "place")
    for batch in batches:
        blocks = [[dict(zip(names, b, strict=True)) for b in text_blocks(page.as_py())] for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(blocks, kind)],
                                         names=["page_id", "url", "blocks"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for each row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line; inside a block white space becomes one
    space. A null or empty page, and one without main text, gives an empty text.
    Repeated rows each give a row; an empty table gives none; other columns are not read.
    """
    is_main = learn_blocks(_labelled(pages.sparkSession))
    read = texts_of(pages, "page_id", "url", "html")
    types = ", ".join(f"{c} {read.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    blocks = read.mapInArrow(_parse, f"{types}, blocks array<struct<text string, words int, linked int, place int>>")
    kept = blocks.withColumn("blocks", _with_features("text")).withColumn("blocks", F.expr(f"filter(blocks, b -> {is_main} = 1)"))
    return (kept.select("page_id", "url", F.array_join("blocks.text", "\n\n").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
