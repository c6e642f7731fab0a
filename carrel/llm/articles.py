"""Article extraction and boilerplate removal using neighbouring pages and per-host line counts.

A page is first diffed against its neighbours to separate template lines from page-specific ones.
The article is then located among the page-specific lines. These are dropped only with evidence
that they are boilerplate, and article headings and paragraphs are never dropped just because other
pages share them.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise

import xxhash

from carrel.llm.alignment import longest_common_subsequence
from carrel.llm.html_lines import Line

# A line is part of the template if its host frequency reaches this fraction of the page's maximum.
_TEMPLATE_THRESHOLD = 0.9
# A neighbour sharing this fraction of the non-template text is a near-duplicate and doesn't vote.
_DUPLICATE_THRESHOLD = 0.9
# An ambiguously named element is the body if it outweighs the other unique text by this factor.
_OVERRIDE_FACTOR = 10
# Minimum number of paragraphs in a complete article. A short line counts as half a paragraph.
_WHOLE_ARTICLE = 2
_PARAGRAPH_CHARS = 80
# Headings of comment and related-article sections, in English, French, German and Spanish.
_ASIDE_HEADING = re.compile(
    r"[\W\d]*((reader |user )?comments?|replies|leave a (comment|reply)|commentaires?|kommentare?"
    r"|comentarios?|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)


def line_key(line: Line) -> int:
    """Return a positive 63-bit hash of a line's DOM path and text."""
    return (
        xxhash.xxh3_64_intdigest(line.text.encode(errors="replace"), line.path) >> 1 | 1
    )


def extract_article_lines(
    page: Sequence[Line],
    neighbours: Sequence[Sequence[Line]],
    host_counts: Mapping[int, int] | None = None,
) -> list[str]:
    """Extract the text blocks of a page's article.

    ``host_counts`` maps each common line's :func:`line_key` to the number of pages on the host
    that contain it.
    """
    shared = find_shared_lines(page, neighbours, host_counts or {})
    return [page[i].text for i in _Article(page, shared).places()]


def find_shared_lines(
    page: Sequence[Line],
    neighbours: Sequence[Sequence[Line]],
    host_counts: Mapping[int, int],
) -> set[int]:
    """Return the indices of lines that align with at least half of the voting neighbours.

    Near-duplicates and pages with no lines in common don't vote. If no voters remain, as in the
    middle of a long run of duplicates, fall back to the host's template.
    """
    counts = [host_counts.get(line_key(line), 0) for line in page]
    min_count = max(_TEMPLATE_THRESHOLD * max(counts, default=0), 1)
    template = {i for i, count in enumerate(counts) if count >= min_count}
    weights = [
        0 if i in template or line.is_aside or line.is_link else len(line.text)
        for i, line in enumerate(page)
    ]
    texts = [line.text for line in page]
    overlap_limit = _DUPLICATE_THRESHOLD * sum(weights)
    aligned = (
        longest_common_subsequence(texts, [line.text for line in other])
        for other in neighbours
    )
    eligible = [
        lcs for lcs in aligned if lcs and sum(weights[i] for i in lcs) < overlap_limit
    ]
    if not eligible:
        return template
    votes = Counter(chain.from_iterable(eligible))
    return {i for i, count in votes.items() if 2 * count >= len(eligible)}


class _Article:
    def __init__(self, page: Sequence[Line], shared: Collection[int]):
        self._page, self._shared = page, shared
        # Weight each line by character count; shared lines, links and headlines get 0.
        self._weights = [
            0 if i in shared or line.is_link or line.is_headline else len(line.text)
            for i, line in enumerate(page)
        ]

    def places(self) -> list[int]:
        page = self._page
        asides = set(self._under_aside_headings())
        indices = [
            i for i, line in enumerate(page) if not line.is_aside and i not in asides
        ]
        indices = self._without_doubtful(indices)
        return self._without_template(self._extent(indices)) if indices else []

    def _under_aside_headings(self) -> Iterator[int]:
        """Yield the indices of lines under the template's comment or related-article headings.

        A section ends at the next template heading or at the end of its container.
        """
        depth = None
        for i, line in enumerate(self._page):
            is_shared = i in self._shared and not line.is_link
            if is_shared and line.is_label and _ASIDE_HEADING.fullmatch(line.text):
                depth = line.depth
            elif depth is not None and (
                line.meets < depth or is_shared and line.is_label
            ):
                depth = None
            if depth is not None:
                yield i

    def _without_doubtful(self, indices: list[int]) -> list[int]:
        weights = self._weigh(indices, "doubt")
        unambiguous_weight = weights.pop(0, 0)
        largest = max(weights, key=weights.get, default=0)
        accepted = (
            largest if weights[largest] > _OVERRIDE_FACTOR * unambiguous_weight else 0
        )
        return [i for i in indices if self._page[i].doubt in (0, accepted)]

    def _extent(self, indices: list[int]) -> list[int]:
        """Select the lines marked up as the article, or else those from the headline onward."""
        page = self._page
        headlines = [i for i in indices if page[i].is_headline]
        if markup_level := max((page[i].marking for i in headlines), default=0):
            return [i for i in indices if page[i].marking >= markup_level]

        title_idx = next((i for i in headlines if i not in self._shared), None)
        threads = self._comment_threads([i for i in indices if i >= (title_idx or 0)])
        candidates = [i for i in indices if page[i].thread not in threads]
        path_weights = self._weigh(candidates, "path")
        body_idx = max(
            candidates, key=lambda i: (path_weights[page[i].path], self._weights[i])
        )
        if title_idx is not None and title_idx > body_idx and self._weights[body_idx]:
            title_idx = None
        if markup_level := page[body_idx].marking:
            return [
                i for i in indices if page[i].marking >= markup_level or i == title_idx
            ]
        start = body_idx if title_idx is None else title_idx
        core = self._container(
            body_idx, min(page[body_idx].depth, self._meeting(start, body_idx))
        )
        return self._without_strays(
            [i for i in candidates if i >= (title_idx or 0)], core
        )

    def _comment_threads(self, indices: list[int]) -> set[int]:
        """Find comment threads: lists of similar records after a complete article's container."""
        page = self._page
        content = [i for i in indices if self._weights[i]]
        threads = set()
        paragraph_counts = Counter()
        is_complete = False
        for prev_idx, i in pairwise(content):
            previous, line = page[prev_idx], page[i]
            paragraph_counts[previous.path] += (
                1 if len(previous.text) >= _PARAGRAPH_CHARS else 0.5
            )
            is_complete |= paragraph_counts[previous.path] >= _WHOLE_ARTICLE
            if (
                is_complete
                and line.thread not in (0, previous.thread)
                and line.path != previous.path
                and self._meeting(prev_idx, i) < previous.depth
            ):
                threads.add(line.thread)
        return threads

    def _without_strays(self, indices: list[int], core: range) -> list[int]:
        """Drop likely ads outside ``core``, the range containing the headline and body.

        These are lines off the article's DOM paths that are isolated or separated from the article
        by template lines.
        """
        page = self._page
        content = [i for i in indices if self._weights[i]]
        core_content = [i for i in content if i in core]
        if len(core_content) < _WHOLE_ARTICLE:
            return indices
        article_paths = {page[i].path for i in core_content}
        boundaries = [i for i in indices if i in self._shared and not page[i].is_label]
        lower = max(
            (bound for bound in boundaries if bound < core_content[0]), default=-1
        )
        upper = min(
            (bound for bound in boundaries if bound > core_content[-1]),
            default=len(page),
        )
        ad_indices = set()
        for path, group in groupby(content, lambda i: page[i].path):
            i, *rest = group
            is_isolated = not rest and not page[i].is_label
            if path not in article_paths and (is_isolated or not lower < i < upper):
                ad_indices.update([i], rest)
        return [i for i in indices if i not in ad_indices]

    def _without_template(self, indices: list[int]) -> list[int]:
        """Drop links and shared lines unless they are part of the body text."""
        page, shared = self._page, self._shared
        unique = [
            i
            for i in indices
            if self._weights[i] or page[i].is_headline and i not in shared
        ]
        article_span = range(min(unique, default=0), max(unique, default=0))
        article_paths = {page[i].path for i in unique}
        # A marked-up article with no unique body text is a duplicate of its neighbours' article.
        is_duplicate = not any(self._weights[i] for i in unique)
        selected, keep = [], False
        for i in reversed(indices):
            line = page[i]
            is_content_heading = line.is_label and keep
            if i not in shared:
                keep = (
                    line.path in article_paths or is_content_heading or line.marking > 1
                )
            elif line.is_link or not line.is_prose:
                keep = False
            elif i in article_span:
                keep = line.path in article_paths or is_content_heading
            else:
                keep = line.marking > 0 and (is_duplicate or line.path in article_paths)
            if keep:
                selected.append(i)
        return selected[::-1]

    def _weigh(self, indices: list[int], group_by: str) -> Counter:
        weights = Counter()
        for i in indices:
            weights[getattr(self._page[i], group_by)] += self._weights[i]
        return weights

    def _meeting(self, first: int, last: int) -> int:
        """Return the depth of the lowest common ancestor block of two lines."""
        depths = (self._page[i].meets for i in range(first + 1, last + 1))
        return min(depths, default=self._page[last].depth)

    def _container(self, index: int, depth: int) -> range:
        """Return the line range of the block at ``depth`` that contains line ``index``."""
        start, stop = index, index + 1
        while start and self._page[start].meets >= depth:
            start -= 1
        while stop < len(self._page) and self._page[stop].meets >= depth:
            stop += 1
        return range(start, stop)
