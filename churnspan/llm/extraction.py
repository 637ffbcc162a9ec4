"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth 2009).

Words get positive scores and tags negative scores, using naive Bayes weights estimated from labelled pages. A linear
scan finds the contiguous token span with the highest total score, and its text blocks are extracted.

Training labels come from pages that mark their article with an ``article`` or ``main`` element, and the learned
weights apply to all pages. When present, this markup also adjusts the scores: tags inside the article are penalised
less, and words outside it are down-weighted.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from churnspan.llm.corpus import (
    null_safe_join,
    cast_id_to_long,
    sample_ids,
    text_or_empty,
)
from churnspan.llm.markup import (
    FURNITURE,
    INLINE_TAG,
    LAYOUT_TAGS,
    LINK_WORD,
    PROSE_TAGS,
    WORD,
    Page,
)

# Prior weight of each token feature. The prior is equivalent to _PRIOR_PSEUDOCOUNT observations.
_PRIOR_WEIGHTS = (
    {WORD: 1.0, LINK_WORD: 0.1, INLINE_TAG: -0.25, FURNITURE: -2.0}
    | dict.fromkeys(PROSE_TAGS, -0.25)
    | dict.fromkeys(LAYOUT_TAGS, -3.25)
)
_PRIOR_PSEUDOCOUNT = 20
_WORD_LIMITS = (0.05, 1.0)
_TAG_LIMITS = (-4.0, -0.05)
_DECLARATION_DISCOUNT = 0.01


@dataclass(frozen=True)
class Extractor:
    """Main text extractor with one weight per token feature."""

    weights: Mapping[str, float] = field(default_factory=_PRIOR_WEIGHTS.copy)

    @classmethod
    def fit(
        cls, pages: DataFrame, max_pages: int = 5_000, seed: int = 0
    ) -> "Extractor":
        """Sample at most ``max_pages`` (page_id, html) rows and fit the weights on those with article markup.

        Unseen features keep their prior weight. If no sampled page has article markup, all features do.
        """

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[tuple[str, bool]] = Counter()
            for batch in batches:
                for page in (Page.read(html.as_py()) for html in batch["html"]):
                    if article := page.declared_article():
                        for position, token in enumerate(page.tokens):
                            counts[token.feature, position in article] += token.count
            if counts:
                yield pa.record_batch(
                    [*map(list, zip(*counts)), list(counts.values())],
                    ["feature", "inside", "uses"],
                )

        sampled_ids = broadcast(
            sample_ids(pages.select(cast_id_to_long("page_id")), max_pages, seed)
        )
        sample = null_safe_join(
            pages.select(
                cast_id_to_long("page_id"), text_or_empty("html").alias("html")
            ),
            sampled_ids,
            ["page_id"],
        )
        partial_counts = sample.mapInArrow(
            count_tokens, "feature string, inside boolean, uses long"
        )
        totals = partial_counts.groupBy("feature", "inside").sum("uses").collect()
        inside, outside = (
            {name: n for name, label, n in totals if label == target}
            for target in (True, False)
        )
        return cls(
            {
                feature: _smoothed_log_ratio(feature, inside, outside)
                for feature in _PRIOR_WEIGHTS
            }
        )

    def main_text(self, html: Column) -> Column:
        """Extract a full page's article, with entities decoded, whitespace collapsed and a blank line between blocks.

        Returns an empty string if the page is null, empty or has no article. Ties resolve to the earliest span.
        Rows are processed independently, so duplicate rows get identical results.
        """

        @arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.read(page.as_py() or "") for page in pages], pa.string()
            )

        return extract(html.cast("string"))

    def read(self, html: str) -> str:
        page = Page.read(html)
        tokens = page.tokens
        start, end, score = find_max_subarray(self._scores(page))
        if score < self.weights[WORD] / 2:
            return ""
        while start > 0 and tokens[start - 1].text is not None:
            start -= 1
        while end < len(tokens) and tokens[end].text is not None:
            end += 1
        runs = groupby(
            (token.text for token in tokens[start:end]),
            key=lambda text: text is not None,
        )
        blocks = (
            " ".join("".join(texts).split()) for is_text, texts in runs if is_text
        )
        return "\n\n".join(filter(None, blocks))

    def _scores(self, page: Page) -> Iterator[float]:
        article = page.declared_article()
        for position, token in enumerate(page.tokens):
            score = self.weights[token.feature] * token.count
            contradicts_markup = article is not None and (position in article) != (
                score > 0
            )
            yield score * _DECLARATION_DISCOUNT if contradicts_markup else score


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return (start, end, sum) of the first maximum subarray (Kadane's algorithm); empty if no score is positive."""
    best, start, total = (0, 0, 0.0), 0, 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best[2]:
            best = (start, position + 1, total)
    return best


def _smoothed_log_ratio(
    feature: str, inside: Mapping[str, int], outside: Mapping[str, int]
) -> float:
    """Return the log ratio of a feature's relative frequencies inside and outside articles.

    The result is clipped to keep the expected sign, then shrunk towards the prior.
    """
    p_inside, p_outside = (
        (counts.get(feature, 0) + 1) / (sum(counts.values()) + 2)
        for counts in (inside, outside)
    )
    low, high = _WORD_LIMITS if feature in (WORD, LINK_WORD) else _TAG_LIMITS
    log_ratio = min(max(math.log(p_inside / p_outside), low), high)
    n_observed = inside.get(feature, 0) + outside.get(feature, 0)
    return (n_observed * log_ratio + _PRIOR_PSEUDOCOUNT * _PRIOR_WEIGHTS[feature]) / (
        n_observed + _PRIOR_PSEUDOCOUNT
    )
