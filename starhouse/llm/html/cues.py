"""Detect cues about an element's purpose from keywords in attributes such as class, id and role."""

import re
from functools import lru_cache

# Keywords commonly used to name each type of page section.
CUE_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "head header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navi navigation pager "
    "pagination skip toc toolbar topnav",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification "
    "overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising adverts banner promo "
    "promoted promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses "
    "thread",
    "teaser": "more popular recommended related share sharing social tags teaser trending",
    "credit": "author bio byline meta",
}
CUE_FLAGS = {cue: 1 << bit for bit, cue in enumerate([*CUE_WORDS, "hidden"])}
BOILERPLATE_CUES = sum(
    CUE_FLAGS[cue] for cue in CUE_WORDS if cue not in ("content", "header")
)

_WORD_TO_CUE = {
    word: CUE_FLAGS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}
_NAMING_ATTRIBUTES = {"aria-label", "class", "id", "itemprop", "role"}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_CACHED_LENGTH = 200


def extract_cues(attributes: str) -> int:
    """Return a bitmask of the ``CUE_FLAGS`` found in a start tag's attributes."""
    return (
        _parse_cues_cached if len(attributes) <= _MAX_CACHED_LENGTH else _parse_cues
    )(attributes)


def _parse_cues(attributes: str) -> int:
    cues = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            for word in _WORD.findall(value):
                cues |= _WORD_TO_CUE.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            cues |= CUE_FLAGS["hidden"]
    return cues


_parse_cues_cached = lru_cache(maxsize=2**14)(_parse_cues)
