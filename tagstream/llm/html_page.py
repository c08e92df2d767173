"""Parse an HTML page into text blocks and hashed subtrees, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Element categories, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset(("br", "hr"))
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_BLOCK_TAGS = _ITEM_TAGS | frozenset(
    """address article aside blockquote body caption center details dialog div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend main menu nav ol p
    pre search section summary table tbody tfoot thead ul""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# A block is navigation if its link density exceeds 0.5; paragraphs and headlines allow more.
_LINK_DENSITY_THRESHOLDS = {"p": 0.9, "h1": 1.0}

# Tags, roles and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav search select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# Modifier and taxonomy classes describe an element's features or an article's topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
_TAXONOMY_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag)-\S*")
_NUMBER_PATTERN = re.compile(r"\d+")


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }


def _get_class_and_id(attributes: dict[str, str]) -> str:
    return f"{attributes.get('class', '')} {attributes.get('id', '')}"


def _classify_element(tag: str, attribute_text: str) -> str:
    """Classify an element by its markup as "furniture" (boilerplate), "article", "main" or ""."""
    if attribute_text and tag not in ("html", "body", "main"):
        attributes = _parse_attributes(attribute_text)
        class_and_id = _get_class_and_id(attributes)
        class_and_id = (
            _TAXONOMY_CLASS_PATTERN.sub("", class_and_id)
            if tag == "article"
            else class_and_id
        )
        names = re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", class_and_id))
        role = attributes.get("role")
        is_hidden = "hidden" in attributes or re.search(
            r"display:\s*none", attribute_text
        )
        if (
            is_hidden
            or role in _BOILERPLATE_ROLES
            or _BOILERPLATE_NAMES.intersection(names)
        ):
            return "furniture"
        if role in ("article", "main"):
            return role
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    return tag if tag in ("article", "main") else ""


@dataclass(slots=True)
class _Block:
    text: str
    # Number of enclosing boilerplate elements.
    depth: int
    is_link: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    kind: str = ""
    depth: int = 0
    in_link: bool = False
    # Boilerplate depth of the enclosing article, if any.
    article_depth: int | None = None
    # Half-open range of the element's text blocks in the page's block list.
    first: int = 0
    end: int = 0
    # Subtree hash, seeded with the tag path hash (``place``) and updated as each child closes.
    digest: int = 0
    place: int = 0
    prose_chars: int = 0
    # Number of prose characters directly in this element, excluding its children.
    own_chars: int = 0
    # Number of enclosing block elements.
    level: int = 0
    attribute_text: str = ""

    def absorb(self, content: bytes) -> None:
        self.digest = xxhash.xxh3_64_intdigest(content, self.digest) >> 1


@dataclass
class _TreeBuilder:
    """Builds the element tree, following the browser parsing rules that affect text blocks."""

    root: _Element
    blocks: list[_Block] = field(default_factory=list)
    elements: list[_Element] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._open, self._open_blocks = [self.root], [self.root]
        self._n_open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0

    def text(self, raw: str) -> None:
        element = self._open[-1]
        if element.depth == self._open_blocks[-1].depth:
            self._pending.append(html.unescape(raw))
            self._link_chars += element.in_link * len(self._pending[-1].strip())

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            parent = self._open_blocks[-1]
            is_link = self._link_chars > _LINK_DENSITY_THRESHOLDS.get(
                parent.tag, 0.5
            ) * len(text)
            is_headline = parent.tag == "h1" and parent.article_depth is not None
            depth = parent.article_depth if is_headline else parent.depth
            self.blocks.append(_Block(text, depth, is_link))
            parent.absorb(text.encode(errors="replace"))
            parent.own_chars += 0 if is_link else len(text)
            container = self._open_blocks[-2] if parent.tag == "p" else parent
            container.prose_chars += 0 if is_link or depth else len(text)
        self._pending, self._link_chars = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS or (tag == "svg" and attribute_text.endswith("/")):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].tag, ()):
            self.end(self._open_blocks[-1].tag)
        parent = self._open[-1]
        kind = _classify_element(tag, attribute_text)
        if kind == "article" and parent.article_depth is not None:
            # Treat a nested article as a reader comment.
            kind = "furniture"
        depth = parent.depth + (kind == "furniture")
        article_depth = depth if kind == "article" else parent.article_depth
        element = _Element(
            tag, kind, depth, parent.in_link or tag == "a", article_depth
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            element.first = len(self.blocks)
            element.level, element.attribute_text = (
                len(self._open_blocks),
                attribute_text,
            )
            path_hash = xxhash.xxh3_64_intdigest(
                tag.encode(), self._open_blocks[-1].place
            )
            element.digest = element.place = path_hash
            self._open_blocks.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag in _BLOCK_TAGS:
                self._end_block()
            return
        while True:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
                element.end = len(self.blocks)
                self.elements.append(element)
                if element.end > element.first:
                    self._open_blocks[-1].absorb(element.digest.to_bytes(8))
            if element.tag == tag:
                return

    def finish(self) -> None:
        while len(self._open) > 1:
            self.end(self._open[-1].tag)
        self._end_block()
        self.root.end = len(self.blocks)


class Page:
    """A parsed page. Subtree hashes depend only on the site, tag path, tags and text."""

    def __init__(self, markup: str, site: int) -> None:
        tree = _TreeBuilder(_Element("", digest=site % 2**63, place=site % 2**63))
        tokens = _MARKUP_PATTERN.split(markup)
        tree.text(tokens[0])
        for slash, tag, attribute_text, text in zip(
            *(tokens[n::5] for n in range(2, 6))
        ):
            if slash:
                tree.end(tag.lower())
            elif tag:
                tree.start(tag.lower(), attribute_text)
            if text:
                tree.text(text)
        tree.finish()
        self.digest = tree.root.digest
        self._site = tree.root.place
        self._blocks = tree.blocks
        self._elements = tree.elements
        densest = max(
            [tree.root, *tree.elements], key=lambda element: element.prose_chars
        )
        self._declared = self._declared_content(has_prose=densest.prose_chars > 0)
        self._content = self._declared or [densest]

    def _declared_content(self, has_prose: bool) -> list[_Element]:
        """Return the outermost articles, falling back to main elements.

        Elements nested in boilerplate qualify only if the page has no other prose.
        """
        candidates = [e for e in self._elements if e.kind in ("article", "main")]
        candidates = [e for e in candidates if not (e.depth and has_prose)]
        best = min(((e.depth, e.kind) for e in candidates), default=None)
        return [e for e in candidates if (e.depth, e.kind) == best]

    def _mask(self, elements: list[_Element]) -> bytearray:
        mask = bytearray(len(self._blocks))
        for element in elements:
            mask[element.first : element.end] = b"\1" * (element.end - element.first)
        return mask

    def _subtrees(self) -> list[_Element]:
        """Return elements with text. Rows, cells and items count only within a table or list."""
        return [
            e for e in self._elements if e.end > e.first and e.tag not in _ITEM_TAGS
        ]

    def subtrees(self) -> dict[int, tuple[bool, int]]:
        """Map each subtree hash to (has main content, content characters directly in its root)."""
        in_content = self._mask(self._content)
        depth = self._content[0].depth
        stats = {}
        for e in self._subtrees():
            has_content = e.tag == "h1" or in_content.find(1, e.first, e.end) >= 0
            stats[e.digest] = has_content, (
                e.own_chars if has_content and e.depth == depth else 0
            )
        return stats

    def layouts(self) -> list[int]:
        """Hash the layout around the main content twice: by tags, then also by classes and ids."""
        in_content = self._mask(self._content)
        level = min(e.level for e in self._content)
        surrounding = (
            e
            for e in self._subtrees()
            if e.level < level or in_content.find(0, e.first, e.end) >= 0
        )
        layout = {(e.place, e.attribute_text) for e in (*surrounding, *self._content)}
        named_layout = {
            (
                path_hash,
                *_NUMBER_PATTERN.sub(
                    "",
                    _TAXONOMY_CLASS_PATTERN.sub(
                        "", _get_class_and_id(_parse_attributes(text))
                    ),
                ).split(),
            )
            for path_hash, text in layout
        }
        return [
            xxhash.xxh3_64_intdigest(ascii(sorted(features)).encode(), self._site) >> 1
            for features in ({path_hash for path_hash, _ in layout}, named_layout)
        ]

    def _likely_content(self, is_template: bytearray) -> list[bool]:
        """Infer a mask of content blocks for a page without an article or main element.

        Uses the smallest element enclosing the densest prose and its headline. Other subtrees that
        start with a template block, such as a label for comments or adverts, are excluded entirely.
        """
        (densest,), subtrees = self._content, self._subtrees()
        headlines = [e for e in subtrees if e.tag == "h1" and not is_template[e.first]]
        core = [densest, *[e for e in headlines if e.first < densest.end][-1:]]
        enclosing = [
            e
            for e in subtrees
            if all(e.first <= c.first and c.end <= e.end for c in core)
        ]
        region = (
            enclosing[0]
            if enclosing and len(core) > 1
            else _Element("", end=len(self._blocks))
        )
        disjoint = (
            e
            for e in subtrees
            if all(e.end <= c.first or c.end <= e.first for c in core)
        )
        is_excluded = self._mask([e for e in disjoint if is_template[e.first]])
        return [
            region.first <= index < region.end
            and not is_excluded[index]
            and not block.is_link
            for index, block in enumerate(self._blocks)
        ]

    def _kept(self, is_template: bytearray) -> list[int]:
        """Return the indices of the blocks that make up the main text."""
        if self._declared:
            in_content, depth = self._mask(self._declared), self._declared[0].depth
        else:
            in_content, depth = self._likely_content(is_template), 0
        return [
            index
            for index, block in enumerate(self._blocks)
            if in_content[index] and not is_template[index] and block.depth == depth
        ]

    def main_text(self, template_hashes: Container[int]) -> tuple[str, int]:
        """Return the main text without template subtrees, and the number of blocks this removed.

        An article that repeats in full is a duplicate rather than a template, so it is retained.
        """
        is_template = self._mask(
            [e for e in self._subtrees() if e.digest in template_hashes]
        )
        for duplicate in (e for e in self._declared if e.digest in template_hashes):
            is_template[duplicate.first : duplicate.end] = bytes(
                duplicate.end - duplicate.first
            )
        indices = self._kept(is_template)
        baseline_indices = self._kept(bytearray(len(self._blocks)))
        text = "\n".join(self._blocks[index].text for index in indices)
        return text, len(set(baseline_indices).difference(indices))
