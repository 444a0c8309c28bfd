"""Main text of web pages, with a site style tree for what a site repeats.

The pages of one host are merged into a tree of element paths. Where a path's presentation (the tags
inside it) and its content hardly vary over the host's pages, their entropy is low: the branch is part
of the site, not of the page, and is removed. Elements that by their tag, role or name hold menus,
notices, adverts, forms, comments and the like are removed everywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored

#: A branch is judged on this many different pages of its host at least, and removed below this importance (0 to 1).
LEAST_PAGES, IMPORTANCE = 10, 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|</?[a-z!?][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_REMOVED_TAGS = set("nav header footer aside form head menu dialog button select".split())
#: Words in class, id and role that name what is not the article, and words that overrule them unless one of them stands last.
_REMOVED_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header menu modal nav navbar navigation newsletter notice notices "
    "popup promo promotion related replies respond search share sidebar social sponsor sponsored subscribe widget".split()
)
_KEPT_NAMES = set("article body content entry main page post story text".split())
#: What an opening tag closes by itself.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def blocks_of(html: str) -> list[tuple[str, bool, str, str]]:
    """The text blocks of a page outside removed elements: (path, inside an article, tags in the path's element, text).

    A path names the elements from the root, with their classes. White space in a block is one space and
    character references are decoded. Tags that are never closed end with the element around them.
    """
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, removed, inside an article
    inner: dict[str, list[str]] = {}
    found: list[tuple[str, bool, str]] = []
    parts: list[str] = []
    end = 0

    def close() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            found.append((*place, text))
        parts.clear()

    place = ("", False)
    html, tokens = _tokens(html)
    for token in tokens:
        _, path, removed, article = stack[-1]
        if not removed and (text := html[end : token.start() if token else len(html)]):
            if not parts:
                place = (path, article)
            parts.append(text)
        if token is None:
            break
        end, tag = token.end(), (token[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS or tag in _REMOVED_TAGS:
            close()
        elif tag == "br" and parts:
            parts.append(" ")
        if token[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                del stack[at:]
            continue
        if tag in _BLOCKS:
            closed = _CLOSES.get(tag, {"p"})
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in closed or stack[i][0] in _BLOCKS), 0)
            if at and stack[at][0] in closed:
                del stack[at:]
            _, path, removed, article = stack[-1]
        if tag in _EMPTY:
            continue
        names, hidden = _attributes(token[4]) if token[4] else ([], False)
        if tag in _BLOCKS or tag in _REMOVED_TAGS:
            inner.setdefault(path, []).append(tag)
            path = f"{path}/{'.'.join([tag, *names])}"
        removed = removed or tag in _REMOVED_TAGS or _is_removed(names) or hidden
        stack.append((tag, path, removed, article or tag in ("article", "main")))
    close()
    return [(path, article, " ".join(inner.get(path, ())), text) for path, article, text in found]


def _tokens(html: str) -> tuple[str, list[re.Match | None]]:
    """The page with its markup found, and None for its end. Each character is read a bounded number of times."""
    # No tag ends in what follows the last ">", so it isn't searched for one from each "<" again.
    last = html.rfind(">") + 1
    found = list(_TOKEN.finditer(html, 0, last))
    if found and found[-1].end() == last and _is_open(found[-1]):
        return html[:last], [*found, None]
    return html[:last] + html[last:].partition("<!--")[0], [*found, None]


def _is_open(token: re.Match) -> bool:
    """Whether a comment or an element without markup inside runs on to the end of the page."""
    if token[1]:
        return not re.search(rf"</{token[1]}\s*>\Z", token[0][-len(token[1]) - 99 :], re.I)
    return token[0].startswith("<!--") and not token[0].endswith("-->")


def _attributes(text: str) -> tuple[list[str], bool]:
    """The words of class, id and role, and whether the element is hidden."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in reversed(list(_ATTRIBUTE.finditer(text)))}
    names = sorted({w.lower() for key in ("class", "id", "role") for w in found.get(key, "").split()})
    return names, "hidden" in found or found.get("aria-hidden", "").lower() == "true" or bool(_NOT_SHOWN.search(found.get("style", "")))


def _is_removed(names: list[str]) -> bool:
    parts = [[w for w in re.split(r"[-_\d]+", name) if w] for name in names]
    words = {w for part in parts for w in part}
    # The last word says what it is: "post-comments" are comments, "comment-text" may be text.
    if any(len(part) > 1 and part[-1] in _REMOVED_NAMES and part[0] in _KEPT_NAMES for part in parts):
        return True
    return bool(words & _REMOVED_NAMES) and not words & _KEPT_NAMES


def main_text(html: str | None, repeated: list[str] | None = None) -> str:
    """The page's article, one block a line, without branches whose path is in ``repeated``.

    A page that marks an article has only the blocks inside it; another has all that are left. The branch
    with most of a marked article's text is its body, and stays however many pages repeat it.
    """
    within = lambda path, branch: path == branch or path.startswith(branch + "/")
    found, skipped, size = blocks_of(html or ""), list(repeated or ()), Counter()
    for path, article, _, text in found:
        size[path] += article * len(text)
    if skipped and size.total():
        body = max(size, key=size.get)
        skipped = [s for s in skipped if not within(body, s)]
    found = [b for b in found if not any(within(b[0], s) for s in skipped)]
    marked = [b for b in found if b[1]]
    return "\n".join(text for *_, text in marked or found)


def repeated_branches(pages: DataFrame) -> DataFrame:
    """Rows (_host, html) -> (_host, repeated): the element paths that a host's pages share, by low entropy.

    Each page counts once per path with a digest of its presentation and one of its content. Pages with the
    same blocks count as one: else an article that most of a host's addresses show would look like a part
    of the site. The entropy of either digest over the host's pages, divided by its highest possible value,
    is its importance, and a branch has the higher of the two. Counts are summed before they are shuffled,
    so a host with very many pages is no larger a group than its number of different digests.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["_host"].to_pylist(), batch["html"], strict=True):
                own: dict[str, list[str]] = {}
                for path, _, tags, text in blocks_of(html.as_py() or ""):
                    own.setdefault(path, [tags]).append(text)
                page = blake2b(repr(own).encode(errors="replace"), digest_size=16).hexdigest()
                rows += [(host, page, path, tags, "\n".join(texts)) for path, (tags, *texts) in own.items()]
            columns = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.string())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["_host", "page", "path", "tags", "content"])

    seen = pages.where("_host <> ''").select("_host", "html")
    seen = seen.mapInArrow(measured, "_host string, page string, path string, tags string, content string")
    digests = [F.xxhash64(c).alias(c) for c in ("tags", "content")]
    seen = seen.select("_host", "page", "path", *digests).distinct()
    kinds = F.array(
        F.struct(F.lit("presentation").alias("kind"), F.col("tags").alias("digest")),
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("digest")),
    )
    counts = seen.select("_host", "path", F.inline(kinds)).groupBy("_host", "path", "kind", "digest").agg(F.count("*").alias("n"))
    measures = counts.groupBy("_host", "path", "kind").agg(F.sum("n").alias("m"), F.sum(F.expr("n * ln(n)")).alias("s"))
    # With shares n/m: -sum(n/m * ln(n/m)) / ln(m) = 1 - sum(n ln n) / (m ln m).
    importance = F.expr("1 - s / (m * ln(m))")
    branches = measures.where(F.col("m") >= LEAST_PAGES).groupBy("_host", "path").agg(F.max(importance).alias("importance"))
    return branches.where(F.col("importance") < IMPORTANCE).groupBy("_host").agg(F.collect_set("path").alias("repeated"))


def page_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``main_text`` to ``pages``, replacing a column of that name: each page's article, whole.

    A null or empty page gives ''. A page without a host in its address is read without a style tree.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.withColumn("_host", host)
    branches = stored(repeated_branches(rows.select("_host", F.col(html).alias("html"))))

    def extracted(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeated in columns:
            yield pa.array([main_text(t.as_py(), r.as_py()) for t, r in zip(texts, repeated, strict=True)], pa.string())

    read = F.arrow_udf(extracted, "string")
    return rows.join(branches, "_host", "left").withColumn("main_text", read(html, "repeated")).drop("_host", "repeated")
