"""The main text of web pages, without what their site repeats around it.

Each page is parsed into blocks of text, with end tags implied where HTML lets authors leave them out. Every
element gets a hash of its whole subtree, tags and words alike; inside the article only boxes do, since articles
may share a short paragraph or heading. Spark counts on how many
pages of a host each subtree recurs; a subtree that several pages share is part of
the site's template and is deleted with everything in it. Pages with the same text
count as one, so that copies of a page keep theirs. Elements that announce
themselves as navigation, notices, adverts, forms or comments go as well, so that
hosts with a single page lose theirs too. Where a page marks its article, only
the article is main text, without the comments and repeated boxes in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.url_rules import host_of
from civic_analytics.llm.words import stored

#: A subtree on at least this many different pages of a host belongs to the template, however many pages the host has.
TEMPLATE_PAGES = 3

#: Elements whose content is never main text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer form head header iframe input menu nav noscript object option "
    "script select style svg template textarea title video audio".split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
    "h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What may stand in a page's head. Any other start tag ends a head that was not closed.
HEAD = frozenset("base html head link meta noscript script style template title".split())
#: Elements that a paragraph inside them does not reach out of.
SCOPES = frozenset("button caption html object table td template th".split())
#: Start tags that end an open element: which ones, and the elements in which to look no further.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
#: Deeper elements count as part of the one around them, as in browsers.
MOST_OPEN = 512
#: Words in a class, id or role that announce something other than the article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: A class that makes an article of its own a reader's comment.
COMMENT = re.compile(r"(?:^|\s)(?:comment|reply)(?:s|-\w+)?(?:\s|$)", re.IGNORECASE)
#: Elements that hold the article, and those inside it that may recur as part of a template.
MAIN = frozenset(("article", "main"))
BOXES = frozenset("details div dl fieldset figure ol section table ul".split())
#: Elements too wide to be part of a template, or to be judged by their class.
WHOLE = frozenset(("html", "body", *MAIN))
SPACE = re.compile(r"\s+")


class Open(NamedTuple):
    """An element that is not closed yet."""

    tag: str
    subtree: int  # its number, -1 if it can't belong to a template
    hashed: int  # the subtree that its content counts to: its own or the nearest around it
    dropped: bool
    main: bool


OUTSIDE = Open("", -1, -1, False, False)


class PageParser(HTMLParser):
    """Collects the blocks of a page: their text and the subtrees around them.

    ``blocks`` holds ``(text, subtrees, in_article)``, where ``subtrees`` are positions in ``digests``. The digest of
    a subtree takes in those of the subtrees inside it once they end. Tags that are never closed end with their parent.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[int], bool]] = []
        self.open: list[Open] = []
        self.digests: list = []
        self.text: list[str] = []

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as browsers do

    def _imply_end(self, ended, scope) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in ended:
                self._close(k)
                return
            if self.open[k].tag in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag not in HEAD and any(element.tag == "head" for element in self.open[:2]):
            self._imply_end({"head"}, ())
        if tag in ENDS_PARAGRAPH:
            self._imply_end({"p"}, SCOPES)
        if tag in ENDS:
            self._imply_end(*ENDS[tag])
        if tag in VOID or len(self.open) >= MOST_OPEN:
            return
        around = self.open[-1] if self.open else OUTSIDE
        main, dropped = around.main or tag in MAIN, around.dropped
        if not dropped:
            # an article's own header holds its title
            dropped = tag in DROPPED and not (main and tag == "header")
            if not dropped and attrs:
                telling = ASIDE if tag not in WHOLE or tag == "article" and around.main else COMMENT if tag == "article" else None
                dropped = telling is not None and any(v and k in ("class", "id", "role") and telling.search(v) for k, v in attrs)
        subtree = -1
        if not dropped and (tag in BOXES if main else tag not in WHOLE):
            subtree = len(self.digests)
            self.digests.append(blake2b(digest_size=8))
        self.open.append(Open(tag, subtree, subtree if subtree >= 0 else around.hashed, dropped, main))
        self._mark(f"<{tag}>")

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                if tag in BLOCKS:
                    self._end_block()
                self._close(k)
                return

    def handle_data(self, data):
        if not (self.open and self.open[-1].dropped):
            self.text.append(data)

    def _mark(self, data: str) -> None:
        if self.open and self.open[-1].hashed >= 0:
            self.digests[self.open[-1].hashed].update(data.encode("utf-8", "surrogatepass"))

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            ended = self.open.pop()
            if ended.subtree >= 0 and self.open and self.open[-1].hashed >= 0:
                self.digests[self.open[-1].hashed].update(self.digests[ended.subtree].digest())
            self._mark("</>")

    def _end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if text:
            self._mark(text)
            self.blocks.append((text, [e.subtree for e in self.open if e.subtree >= 0], bool(self.open) and self.open[-1].main))

    def finish(self) -> None:
        """End the page and all that is still open."""
        self.close()
        self._end_block()
        self._close(0)


def parse_page(html: str | None) -> tuple[list[str], list[list[int]], list[int]]:
    """The blocks of a page that may be main text, the subtrees around each, and all subtrees with text.

    Subtrees are given by their hashes. If the page marks an article, its blocks alone are returned.
    """
    parser = PageParser()
    parser.feed(html or "")
    parser.finish()
    hashes = [int.from_bytes(d.digest(), "little", signed=True) for d in parser.digests]
    around = [[hashes[s] for s in subtrees] for _, subtrees, _ in parser.blocks]
    marked = any(main for _, _, main in parser.blocks)
    kept = [k for k, (_, _, main) in enumerate(parser.blocks) if main or not marked]
    return [parser.blocks[k][0] for k in kept], [around[k] for k in kept], list({h for hs in around for h in hs})


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [parse_page(html) for html in batch.html]
        yield pd.DataFrame({
            "page_id": batch.page_id, "url": batch.url, "host": batch.host,
            "texts": [p[0] for p in parsed], "around": [p[1] for p in parsed], "subtrees": [p[2] for p in parsed],
        })


PARSED = (
    "page_id long, url string, host string, texts array<string>, around array<array<long>>, subtrees array<long>"
)


def extract_text(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    Blocks are joined by line ends, in page order; white space inside a block is one
    space. Null, empty and textless pages get an empty text. Pages without a
    host share the empty host. The parsed blocks are stored under ``folder``, a
    new folder that all executors share, so that pages are parsed once.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    rows.mapInPandas(_parse, PARSED).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    parsed = pages.sparkSession.read.schema(f"{PARSED}, row long").parquet(folder)

    subtrees = parsed.select("row", "host", F.xxhash64("texts").alias("content"), F.explode("subtrees").alias("subtree"))
    template = (
        subtrees.groupBy("host", "subtree").agg(F.count_distinct("content").alias("n"))
        .where(F.col("n") >= TEMPLATE_PAGES).select("host", "subtree")
    )
    found = subtrees.join(template, ["host", "subtree"]).groupBy("row").agg(F.collect_list("subtree").alias("template"))
    found = stored(found, "page-templates")  # its size is known then: texts are shuffled only if it is too large to broadcast
    kept = F.filter(
        F.arrays_zip("texts", "around"),
        lambda block: ~F.coalesce(F.arrays_overlap(block.around, F.col("template")), F.lit(False)),
    )
    return parsed.join(found, "row", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda block: block.texts), "\n").alias("text")
    )
