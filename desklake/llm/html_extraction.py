"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth).

Words get positive scores and tags negative ones, based on how often similar tokens are content in labelled pages.
A linear scan then finds the contiguous token span with the highest total score. Extraction requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, pmod, xxhash64

from desklake.llm import corpus
from desklake.llm.page_tokens import (
    AROUND,
    ARTICLE,
    DENSE,
    FURNITURE,
    PARAGRAPH_TAGS,
    INLINE_TAGS,
    PLAIN,
    Page,
    Token,
)

Feature = tuple[str, str, str]

# Prior probability of being content in each zone, for words, linked words, prose tags and other tags.
_PRIORS = {
    ARTICLE: (0.98, 0.9, 0.99, 0.98),
    DENSE: (0.9, 0.4, 0.98, 0.7),
    PLAIN: (0.06, 0.02, 0.7, 0.1),
    AROUND: (0.02, 0.01, 0.1, 0.05),
    FURNITURE: (0.01, 0.01, 0.1, 0.05),
}
_PRIOR_TOKENS = 50
# A tag that is never content offsets the score of this many words that are always content.
_TAG_PENALTY = 6.0


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model holding the content and total token counts per feature from labelled pages."""

    counts: dict[Feature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, feature: Feature) -> float:
        """Return the score of a single word (between 0 and 1) or tag (negative)."""
        zone, kind, name = feature
        name = name.lstrip("/")
        word_prior, link_prior, prose_tag_prior, other_tag_prior = _PRIORS[
            DENSE if (zone, name) == (PLAIN, "h1") else zone
        ]
        is_prose_tag = (
            name in PARAGRAPH_TAGS | INLINE_TAGS
            or name == "a"
            and zone in (ARTICLE, DENSE)
        )
        prior = {"word": word_prior, "link": link_prior}.get(
            kind, prose_tag_prior if is_prose_tag else other_tag_prior
        )
        n_content, n_total = self.counts.get(feature, (0, 0))
        content_prob = (n_content + _PRIOR_TOKENS * prior) / (n_total + _PRIOR_TOKENS)
        return _TAG_PENALTY * (content_prob - 1) if kind == "tag" else content_prob


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first slice with the maximum sum (Kadane's algorithm), or an empty one if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = i + 1, 0.0
        elif running_sum > best_sum:
            best, best_sum = slice(start, i + 1), running_sum
    return best


def _iter_blocks(tokens: list[Token]) -> Iterator[tuple[str, list[Token]]]:
    """Yield each block's whitespace-normalized text and its source tokens, skipping boilerplate."""
    blocks: list[list[Token]] = [[]]
    for token in tokens:
        if token.text and not token.element.furniture:
            blocks[-1].append(token)
        elif blocks[-1] and token.breaks_line():
            blocks.append([])
    for block in blocks:
        if text := " ".join("".join(token.text for token in block).split()):
            yield text, block


def _render_text(tokens: list[Token]) -> str:
    return "\n".join(text for text, _ in _iter_blocks(tokens))


def _extract_page_text(html: str, weight: Callable[[Feature], float]) -> str:
    tokens = Page(html).tokens()
    scores = [
        weight(token.feature()) * (1 if token.tag else token.words) for token in tokens
    ]
    best = find_max_subarray(scores)
    start, stop = best.start, best.stop
    # The span may end at an inline tag such as a link or emphasis, so expand it to block boundaries.
    while start > 0 and not tokens[start - 1].breaks_line():
        start -= 1
    while 0 < stop < len(tokens) and not tokens[stop].breaks_line():
        stop += 1
    return _render_text(tokens[start:stop])


def _extract_article_text(html: str) -> str | None:
    page = Page(html)
    return page.article and _render_text(
        [token for token in page.tokens() if token.element.zone == ARTICLE]
    )


def _apply_html_udf(
    extractor_factory: Callable[[], Callable[[str], str | None]],
) -> Column:
    """Return a text column computed by applying an extractor to each row's ``html`` in an Arrow UDF."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        extractor = extractor_factory()
        return pa.array([extractor(page.as_py()) for page in pages], pa.string())

    return arrow_udf(extract_batch, "string").asNondeterministic()(
        corpus.text_or_empty("html")
    )


def auto_label_pages(pages: DataFrame, sample_pages: int = 3000) -> DataFrame:
    """Build training data from an unlabelled crawl: the ``html`` and article ``text`` of pages with article markup.

    Pages are drawn from a sample of about ``sample_pages`` pages, selected by content hash.
    """
    fraction = sample_pages / max(pages.count(), 1)
    sample = (
        pages.select(corpus.text_or_empty("html"))
        .filter(pmod(xxhash64("html"), 2**40) < fraction * 2**40)
        .distinct()
    )
    return sample.withColumn(
        "text", _apply_html_udf(lambda: _extract_article_text)
    ).filter("text != ''")


def _label_tokens(
    page: Page, tokens: list[Token], content_lines: set[str]
) -> Iterator[bool]:
    """Yield whether each token is content.

    Words are content if their block matches a labelled line. Tags are content if they lie between content
    tokens and are not boilerplate, or if their container holds only content.
    """
    content_tokens = [
        token
        for text, block in _iter_blocks(tokens)
        if text in content_lines
        for token in block
    ]
    content_totals = page.totals(content_tokens)
    content_ids = set(map(id, content_tokens))
    content_positions = [
        i for i, token in enumerate(tokens) if id(token) in content_ids
    ] or [-1]
    for i, token in enumerate(tokens):
        container = (
            token.element
            if token.element.prose or token.element.furniture
            else token.element.parent
        )
        within_content = (
            content_positions[0] < i < content_positions[-1]
            and not token.element.furniture
        )
        yield (
            within_content or 0 < content_totals[container] == container.prose
            if token.tag
            else id(token) in content_ids
        )


def _count_features(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in rows:
        for html, text in zip(*batch.columns):
            page = Page(html.as_py())
            content_lines = set(text.as_py().split("\n"))
            # Count pages with article markup again with it ignored, so the model generalizes to pages without it.
            for use_markup in {True, page.article is None}:
                tokens = page.tokens(use_markup)
                for token, is_content in zip(
                    tokens, _label_tokens(page, tokens, content_lines)
                ):
                    counts[(*token.feature(), is_content)] += (
                        1 if token.tag else token.words
                    )
    if counts:
        yield pa.record_batch(
            [*map(list, zip(*counts)), list(counts.values())],
            ["zone", "kind", "name", "content", "n"],
        )


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from each page's ``html`` and its main ``text``, given as one line per block.

    Features come from fixed vocabularies, so the model has fewer than 2,000 entries. Rows with a null in
    either column are ignored. With no rows, the weights fall back to the built-in priors.
    """
    examples = labelled_pages.select("html", "text").dropna()
    counts = examples.mapInArrow(
        _count_features,
        "zone string, kind string, name string, content boolean, n long",
    )
    totals = counts.groupBy("zone", "kind", "name").agg(
        expr("sum(if(content, n, 0))"), F.sum("n")
    )
    return TokenWeights({tuple(row[:3]): tuple(row[3:]) for row in totals.collect()})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null, empty and boilerplate-only pages produce empty text. Malformed HTML is parsed on a
    best-effort basis. Ties go to the earliest span. Duplicate rows are preserved, and an empty input
    returns no rows.
    """
    text = _apply_html_udf(
        lambda: partial(_extract_page_text, weight=cache(weights.weight))
    )
    return pages.select("page_id", "url", text.alias("text"))
