"""Classify HTML elements as content or boilerplate from their tags and attributes."""

import re
from enum import Enum
from typing import NamedTuple

# Tag sets, in order: block-level elements; void elements; raw text elements, whose content is not
# parsed as markup; elements never rendered as text; labels for the content that follows; prose;
# containers that delimit a region even without a class; elements whose ids are link anchors.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noembed noframes script style textarea title".split())
_HIDDEN_TAGS = RAW_TEXT_TAGS | set(
    "audio button canvas noscript object select svg template video".split()
)
LABEL_TAGS = frozenset("caption dt h2 h3 h4 h5 h6 legend summary td th".split())
PROSE_TAGS = LABEL_TAGS | set("blockquote dd figcaption h1 li p pre".split())
_CONTAINER_TAGS = frozenset("article div main td".split())
_CONTENT_ANCHOR_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    **{tag: (tag,) for tag in ("a", "li")},
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that mark boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Class and id keywords, in order: boilerplate indicators; ambiguous words that count only if the
# rest of the name is layout words; layout words; modifiers that mark a name as state or metadata.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments footer masthead"
    " nav navbar newsletter pagination popup promo sidebar sponsored".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "banner consent cookie cookies menu modal navigation notice related replies reply share social"
    " sponsor subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form icons item left links list main"
    " posts primary reader right section site slot stories top unit user widget wrapper".split()
)
_MODIFIER_WORDS = frozenset(
    "category closed enabled free has is no open tag with without".split()
)
# Keywords that identify, in order: a site header; an article wrapper; an article or its body.
_SITE_WORDS = frozenset("global main site top".split())
_STORY_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = _STORY_WORDS | set("body content text".split())
_CONTENT_TAG_PRIORITY = {"article": 2, "main": 1}

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER = re.compile(r"[-_]\d+")


class ElementRole(Enum):
    """Whether an element is boilerplate, possible boilerplate or content."""

    ASIDE = "aside"
    DOUBTFUL = "doubtful"
    TEXT = "text"


class TagInfo(NamedTuple):
    """Classification of a start tag. ``step`` is the segment it adds to its descendants' path."""

    role: ElementRole
    is_unseen: bool
    is_named: bool
    is_container: bool
    is_header: bool
    is_story: bool
    marking: int
    step: bytes


class TagInfoCache(dict):
    """Cache of :class:`TagInfo` keyed by ``(tag, attributes)``, populated on first access."""

    def __missing__(self, start_tag: tuple[str, str]) -> TagInfo:
        tag, raw_attributes = start_tag
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        self[start_tag] = _classify_tag(
            tag, {name.lower(): "".join(value) for name, *value in matches}
        )
        return self[start_tag]


def _classify_tag(tag: str, attributes: dict[str, str]) -> TagInfo:
    classes, ids = (attributes.get(attr, "").split() for attr in ("class", "id"))
    if tag in ("html", "body"):
        classes = ids = []
    elif tag in _CONTENT_ANCHOR_TAGS:
        ids = []
    role = attributes.get("role", "").lower()
    content_priority = _CONTENT_TAG_PRIORITY.get(tag) or _CONTENT_TAG_PRIORITY.get(
        role, 0
    )
    names = _SERIAL_NUMBER.sub("", " ".join(classes + ids))
    words = _split_name(names)
    is_container = tag in _CONTAINER_TAGS or (
        bool(names) and tag not in _CONTENT_ANCHOR_TAGS
    )
    is_aside = tag in _ASIDE_TAGS or role in _ASIDE_ROLES
    is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    return TagInfo(
        role=ElementRole.ASIDE if is_aside else _infer_role_from_names(classes, ids),
        is_unseen=tag in _HIDDEN_TAGS or bool(is_hidden),
        is_named=bool(names),
        is_container=is_container,
        is_header=tag == "header" or words - _SITE_WORDS == {"header"},
        is_story=bool(content_priority) or not words.isdisjoint(_STORY_WORDS),
        marking=content_priority,
        step=(
            f"{tag} {names}".encode(errors="replace") if names or is_container else b""
        ),
    )


def _infer_role_from_names(classes: list[str], ids: list[str]) -> ElementRole:
    """Infer an element's role from its class names and ids.

    A keyword match alone is not enough: ``has-sidebar`` and ``related-work`` are not boilerplate.
    """
    keywords = _ASIDE_WORDS | _AMBIGUOUS_WORDS
    names = [_split_name(name) for name in classes + ids]
    full_matches = [
        bool(words & keywords) and words <= keywords | _LAYOUT_WORDS for words in names
    ]
    if all(full_matches) and any(words & _ASIDE_WORDS for words in names):
        return ElementRole.ASIDE
    if any(words and words <= _BODY_WORDS for words in names):
        return ElementRole.TEXT
    hints = (
        words & _ASIDE_WORDS and not words & _MODIFIER_WORDS
        for words in names[: len(classes)]
    )
    return ElementRole.DOUBTFUL if any(full_matches) or any(hints) else ElementRole.TEXT


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}
