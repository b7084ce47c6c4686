"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and a low link ratio. Each node is scored by this density,
and the node with the largest sum of child densities is the top node of the article. The minimum
density on the path from the body to the top node is the threshold for including other subtrees.

Pages are independent, so this is a narrow map without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.arrays import to_python_list
from starcast.llm.frames import with_kernel_columns
from starcast.llm.html_blocks import Node, parse_blocks

# Elements are classified as boilerplate by their tag, or by a keyword in their class, id or role
# attribute.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe""".split()
)

# Lower bound on the page's link ratio. Density compares a node's links with the page's, and would
# stop rewarding text length on a page with almost no links.
_MIN_LINK_RATIO = 0.2
# A plain div needs this fraction of the top node's density sum to count as an article section.
_MIN_SECTION_RATIO = 0.35
# A node is a link list if it has multiple links that exceed this fraction of its characters.
_LINK_LIST_RATIO = 0.75
# Maximum length of a text run that may be a byline or tagline rather than prose.
_MAX_LABEL_CHARS = 60
# A subtree is a comment thread if posts exceed this fraction of its characters.
_THREAD_RATIO = 0.75

# If the top node contains no title, siblings with these tags are included regardless of length.
_PROSE_TAGS = {"p", "h2", "h3", "h4", "blockquote", "pre"}

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as has-sidebar, tag-social or post-header don't indicate boilerplate.
_IGNORED_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b(?:article|entry|post|story)[-_]*[Hh]eader"
)


def _is_boilerplate(tag: str, attributes: str, in_article: bool = False) -> bool:
    matches = {tag} & BOILERPLATE_TAGS
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            return True
        if name in ("class", "id", "role"):
            words = re.findall(
                "[A-Z]?[a-z]+|[A-Z]+", _IGNORED_CLASS_PATTERN.sub("", value)
            )
            matches |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    # Keep headers inside an article, since they contain its title.
    return bool(matches - {"header"} if in_article else matches)


def _path_to_root(node: Node | None) -> Iterator[Node]:
    """Yield the node and its ancestors, up to the body."""
    while node:
        yield node
        node = node.parent


def _count_subtree_chars(nodes: list[Node]) -> dict[Node | None, int]:
    """Return the character count of each subtree, with the page total under the key ``None``."""
    chars = defaultdict(int)
    for node in reversed(nodes):
        chars[node] += node.chars
        chars[node.parent] += chars[node]
    return chars


def _drop_boilerplate_nodes(nodes: list[Node]) -> list[Node]:
    """Drop boilerplate subtrees, except wrappers around a landmark and most of the page's text."""
    chars = _count_subtree_chars(nodes)
    landmarks = [
        next((node for node in nodes if node.tag == tag), None)
        for tag in ("main", "h1")
    ]
    if len(articles := [node for node in nodes if node.tag == "article"]) == 1:
        landmarks += articles
    wrappers = {node for landmark in landmarks for node in _path_to_root(landmark)}
    in_article = {nodes[0]: False}
    for node in nodes[1:]:
        if node.parent not in in_article:
            continue
        is_exempt = node in wrappers and 2 * chars[node] > chars[None]
        is_inside = in_article[node.parent]
        if (
            not node.tag
            or is_exempt
            or not _is_boilerplate(node.tag, node.attributes, is_inside)
        ):
            in_article[node] = is_inside or node.tag in ("article", "main")
    return list(in_article)


def _find_posts(nodes: list[Node], chars: dict[Node | None, int]) -> Iterator[Node]:
    """Yield elements that start with a byline or linked heading, followed by more text."""
    first_runs = {}
    for node in reversed(nodes):
        if run := node if node.pieces else first_runs.get(node):
            first_runs[node.parent] = run
            is_byline = (
                run.chars <= _MAX_LABEL_CHARS and run.parent.tag not in _PROSE_TAGS
            )
            is_labelled = is_byline or run.link_chars == run.chars
            if is_labelled and run.chars < chars[node] and node.tag != "section":
                yield node


def _drop_comment_threads(nodes: list[Node]) -> list[Node]:
    """Drop subtrees after the article that consist mostly of posts, such as comments and teasers.

    These can have any class name, and are as dense as the article and often longer. Detection needs
    at least two posts in a subtree, unless an ``article`` element marks where the main text ends.
    """
    titles = [node for node in nodes if node.tag == "h1"]
    chars = _count_subtree_chars(nodes)
    if len(titles) != 1:
        return nodes
    (title,) = titles
    container = next(
        (node for node in _path_to_root(title) if node.tag == "article"), title.parent
    )
    if not chars[title] + _MAX_LABEL_CHARS < chars[container] < chars[None]:
        return nodes

    posts, ancestors = list(_find_posts(nodes, chars)), set(
        _path_to_root(container.parent)
    )
    if container.tag != "article":
        counts = Counter(
            (post.parent, post.tag) for post in posts if post.parent not in ancestors
        )
        posts = [post for post in posts if counts[post.parent, post.tag] > 1]
    post_chars = Counter({post: chars[post] for post in posts})
    for node in reversed(nodes):
        post_chars[node.parent] += min(post_chars[node], chars[node])
    dropped = set()
    for node in nodes[nodes.index(title) :]:
        is_thread = (
            node.parent in ancestors and post_chars[node] > _THREAD_RATIO * chars[node]
        )
        if is_thread or node.parent in dropped:
            dropped.add(node)
    return [node for node in nodes if node not in dropped]


def _compute_densities(
    nodes: list[Node],
) -> tuple[dict[Node, float], dict[Node, float]]:
    """Return each node's composite density and the sum of its children's densities.

    Also rolls up each node's counts into its parent, in place.
    """
    link_ratio = sum(n.link_chars for n in nodes) / max(sum(n.chars for n in nodes), 1)
    link_ratio = max(link_ratio, _MIN_LINK_RATIO)
    density = defaultdict(float)
    density_sum = defaultdict(float)
    for node in reversed(nodes):
        chars = node.chars
        tags = max(node.tags, 1)
        parent = node.parent
        if chars:
            link_penalty = chars / max(chars - node.link_chars, 1) * node.link_chars
            base = math.log(link_penalty + link_ratio * chars + math.e)
            inverse_link_ratio = (
                chars / max(node.link_chars, 1) * tags / max(node.links, 1)
            )
            density[node] = chars / tags * math.log(inverse_link_ratio, base)
        if parent:
            density_sum[parent] += density[node]
            parent.chars += chars
            parent.tags += node.tags + bool(node.tag)
            parent.link_chars += node.link_chars
            parent.links += node.links
    return density, density_sum


def _is_link_list(node: Node) -> bool:
    return node.links > 1 and node.link_chars > _LINK_LIST_RATIO * node.chars


def _is_banner(node: Node) -> bool:
    """Return whether the node is a run of link text that makes up all of its parent div's text."""
    return (
        not node.tag
        and node.parent.tag == "div"
        and node.link_chars == node.parent.chars
    )


def _find_intro_nodes(nodes: list[Node], top_node: Node) -> list[Node]:
    """The nodes from a title outside ``heart`` up to it, unless a menu stands between the two."""
    preceding = nodes[: nodes.index(top_node)]
    for index, node in reversed(list(enumerate(preceding))):
        if node.tag == "h1":
            return preceding[index:]
        if _is_link_list(node):
            break
    return []


def _find_title_container(nodes: list[Node], root: Node) -> Node | None:
    """Return the parent of the first ``h1`` under ``root``, which may be ``root`` itself."""
    subtree = {root}
    for node in nodes:
        if node.parent in subtree:
            if node.tag == "h1":
                return node.parent
            subtree.add(node)
    return None


def _is_article_section(nodes: list[Node], candidate: Node) -> bool:
    """Return whether ``candidate`` is one of three or more sibling sections.

    All non-empty siblings must have the same tag and attributes, and an ``h2`` subheading.
    """
    h2_parents = {node.parent for node in nodes if node.tag == "h2"}
    siblings = [
        node for node in nodes if node.parent is candidate.parent and node.chars
    ]
    return len(siblings) > 2 and all(
        node in h2_parents
        and (node.tag, node.attributes) == (candidate.tag, candidate.attributes)
        for node in siblings
    )


def _find_content_roots(nodes: list[Node]) -> set[Node]:
    """Return the roots of the subtrees that make up the article."""
    density, density_sum = _compute_densities(nodes)
    best_in_subtree = {node: node for node in nodes}
    densest_child = {}
    for node in reversed(nodes[1:]):
        if (
            density_sum[best_in_subtree[node]]
            > density_sum[best_in_subtree[node.parent]]
        ):
            best_in_subtree[node.parent] = best_in_subtree[node]
        current_densest = densest_child.get(node.parent, node)
        densest_child[node.parent] = max(node, current_densest, key=density.get)
    top_node = best_in_subtree[nodes[0]]
    title_parent = _find_title_container(nodes, top_node)
    # Text fragments around a very short article can give the body itself the largest density sum.
    if top_node is nodes[0] and any(
        node.parent is title_parent and node.tag == "p" for node in nodes
    ):
        top_node = best_in_subtree[title_parent]
    elif not title_parent and _is_article_section(nodes, top_node):
        top_node = top_node.parent
    path = dict.fromkeys(_path_to_root(top_node))
    if article := next((node for node in path if node.tag == "article"), None):
        return {article}

    def get_structure(node: Node) -> tuple:
        return (
            node.tag,
            re.sub(r"\d", "", node.attributes),
            densest_child.get(node, node).tag,
        )

    def is_continuation(candidate: Node) -> bool:
        """Return whether a dense subtree is another section with the top node's structure."""
        is_distinctive = top_node.attributes or top_node.tag == "section"
        is_substantial = (
            density_sum[candidate] >= _MIN_SECTION_RATIO * density_sum[top_node]
        )
        return get_structure(candidate) == get_structure(top_node) and bool(
            is_distinctive or is_substantial
        )

    intro_nodes = dict.fromkeys(
        [] if title_parent else _find_intro_nodes(nodes, top_node)
    )
    threshold = min(density[node] for node in path)
    roots = {top_node, *islice(intro_nodes, 1)}
    visited = set(path)
    for node in nodes:
        if (
            node.parent is top_node.parent
            and node.tag in _PROSE_TAGS
            and not title_parent
        ):
            roots.add(node)
        elif node not in path and node.parent in visited and density[node] >= threshold:
            visited.add(node)
            if node in intro_nodes or is_continuation(best_in_subtree[node]):
                roots.add(best_in_subtree[node])
    return roots


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    nodes = _drop_comment_threads(
        _drop_boilerplate_nodes(parse_blocks(html, _is_boilerplate))
    )
    content, blocks = _find_content_roots(nodes), []
    for node in nodes:
        if node.parent in content and not (_is_link_list(node) or _is_banner(node)):
            content.add(node)
            if node.pieces:
                blocks.append(" ".join("".join(node.pieces).split()))
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add ``text``, each page's article as plain text, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null or empty HTML yields an empty string, and malformed HTML is parsed on a best-effort basis.
    Ties between subtrees go to the outer one, then the later one. Duplicate rows get identical
    results.
    """

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        texts = [extract_article_text(html) for html in to_python_list(htmls)]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return with_kernel_columns(
        pages, html_column, extract_batch, "text STRING, n_chars BIGINT"
    )
